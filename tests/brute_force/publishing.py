"""Build the reference catalog of published datasets from each dataset's expected rows."""

import re
from collections import Counter

from fleetfuel.plans.usage_sql import EXPORT_MONTHLY_REPORT
from tests.brute_force import tanks


def publish_reports(sample):
    reports = [
        row
        for row in sample.sql(EXPORT_MONTHLY_REPORT)
        if re.fullmatch(r"\d{4}-\d\d", row["year_month"])
    ]
    row_counts = {
        (row["dataset"], row["year_month"]): row["row_count"] for row in reports
    }
    row_counts |= Counter(
        ("Tanks", str(row["report_date"])) for row in tanks.export_tank_ranking(sample)
    )
    return [
        {
            "dataset": dataset,
            "period": period,
            "path": (
                f"fuel_tank_dashboard_{period}.csv"
                if dataset == "Tanks"
                else f"fuel_report_{period}/{dataset}"
            ),
            "row_count": count,
            "latest": period
            == max(
                other_period for name, other_period in row_counts if name == dataset
            ),
        }
        for (dataset, period), count in row_counts.items()
    ]
