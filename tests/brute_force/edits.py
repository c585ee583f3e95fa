"""Reference implementation of user edits, applied sequentially."""

import re

from fleetfuel.operators.alerts import ALERT_KEY
from fleetfuel.plans.alerts_sql import ALERT_DELIVERY, ALERT_DISPATCH
from fleetfuel.plans.usage_sql import DASHBOARD_VEHICLES
from tests.brute_force import files
from tests.brute_force import values as v

_LIMIT_COLUMNS = ("combined_limit_liters", "turpak_limit_liters", "cards_limit_liters")


def _get_ordered_edits(sample, kind):
    edits_by_id = {
        edit["edit_id"]: edit
        for edit in sample.rows("admin_edits")
        if edit["kind"] == kind
    }
    return [
        edit | {"plate": v.plate(edit["plate"]), "body": v.load_json(edit["body"])}
        for _, edit in sorted(edits_by_id.items())
    ]


def _get_updated_fields(body):
    """Return the field values set by an edit."""
    provided = {
        name: v.as_text(value) for name, value in body.items() if v.as_text(value)
    }
    provided.setdefault("combined_limit_liters", provided.get("monthly_limit_liters"))
    updates = {
        name: v.decimal(
            re.sub("[ \xa0]", "", v.trim(provided.get(name))).replace(",", "."), 12, 2
        )
        for name in _LIMIT_COLUMNS
    }
    updates["limit_mode"] = provided.get("limit_mode")
    if flag := provided.get("unlimited"):
        truthy_match = re.fullmatch("1|true|yes|y|on|да", v.lower(flag.strip()))
        updates["unlimited"] = bool(
            float(flag) if isinstance(flag, v.JsonNumber) else truthy_match
        )
    text_fields = {
        name: v.as_text(body[name]) for name in body.keys() & {"group_name", "note"}
    }
    return {
        name: value for name, value in updates.items() if value is not None
    } | text_fields


def _apply_limit_edits(sample, edits):
    limits = {
        row["plate"]: row
        for row in sorted(
            sample.rows("vehicle_limits"), key=lambda row: row["limit_id"]
        )
    }
    defaults = dict.fromkeys((*_LIMIT_COLUMNS, "limit_mode", "group_name", "note")) | {
        "unlimited": False
    }
    for plate, body in edits:
        if plate and isinstance(body, dict):
            row = limits.get(plate, defaults) | _get_updated_fields(body)
            mode = (
                "separate"
                if v.lower(v.trim(row["limit_mode"])) == "separate"
                else "combined"
            )
            limits[plate] = row | {
                "plate": plate,
                "limit_mode": mode,
                "monthly_limit_liters": row["combined_limit_liters"],
            }
    return list(limits.values())


def patch_limits(sample):
    return _apply_limit_edits(
        sample,
        [(edit["plate"], edit["body"]) for edit in _get_ordered_edits(sample, "limit")],
    )


def limit_change_alerts(sample):
    def index_by_key(alerts):
        return {
            tuple((name, alert[name]) for name in ALERT_KEY): alert for alert in alerts
        }

    limits = [
        {"limit_id": 2**62 + index} | row
        for index, row in enumerate(patch_limits(sample))
    ]
    queued = index_by_key(sample.sql(ALERT_DISPATCH))
    due = index_by_key(sample.sql(ALERT_DELIVERY, vehicle_limits=limits))
    null_alert = dict.fromkeys(
        ("usage_pct", "remaining_liters", "status", "message", "sent_at", "delivery")
    )
    assert queued.keys() - due.keys() and due.keys() - queued.keys()
    return [
        dict(key)
        | due.get(key, null_alert)
        | {"outcome": due.get(key, null_alert)["delivery"] or "withdrawn"}
        | {"queued_usage_pct": queued.get(key, null_alert)["usage_pct"]}
        for key in queued | due
    ]


def load_limit_files(sample):
    tables = sorted(files.tables(sample, "limits"), key=lambda table: table["file_id"])
    records = [
        record for table in tables for record in files.to_named_records(table).values()
    ]
    return _apply_limit_edits(
        sample, [(v.plate(record.get("plate")), record) for record in records]
    )


def _validate_comment_edit(edit):
    if not isinstance(edit["body"], dict):
        return edit | {"reason": "bad_body"}
    month = (
        v.trim(v.as_text(edit["body"].get("year_month")))
        or f"{edit['edited_at']:%Y-%m}"
    )
    comment = edit["body"].get("comment", "")
    violations = {
        "no_plate": not edit["plate"],
        "bad_month": not re.fullmatch("[0-9]{4}-(0[1-9]|1[012])", month),
        "not_text": type(comment) is not str,
        "too_long": len(str(comment)) > 4000,
    }
    return edit | {
        "year_month": month,
        "comment": comment,
        "reason": next(filter(violations.get, violations), None),
    }


def rejected_comment_edits(sample):
    return [
        edit
        for edit in map(_validate_comment_edit, _get_ordered_edits(sample, "comment"))
        if edit["reason"]
    ]


def merge_comments(sample):
    comments = {}
    for edit in map(_validate_comment_edit, _get_ordered_edits(sample, "comment")):
        if edit["reason"] is None:
            existing = comments.pop(
                (edit["plate"], edit["year_month"]), {"created_at": edit["edited_at"]}
            )
            if text := edit["comment"].strip():
                comments[edit["plate"], edit["year_month"]] = (
                    existing
                    | edit
                    | {
                        "comment_text": text,
                        "updated_at": edit["edited_at"],
                    }
                )
    return list(comments.values())


def management_dashboard(sample):
    comments = {
        (row["plate"], row["year_month"]): row["comment_text"]
        for row in merge_comments(sample)
    }
    return [
        row | {"comment_text": comments.get((row["plate"], row["year_month"]))}
        for row in sample.sql(DASHBOARD_VEHICLES)
    ]
