"""Detect defects in conversations and repair their structure with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant turn pairs.
Edits are planned from a compact numeric summary of each turn (see ``edit_paths``) and then joined back to the turns,
so a conversation's full text never has to be collected in a single task.

The sorted turns are split at arbitrary positions into bounded-size chunks (the ``piece`` column), which are planned
independently. For a multi-chunk conversation, the states at the chunk boundaries are resolved first, using a small
cost table per chunk. This avoids skew: even a conversation with a third of all turns is spread across the cluster.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    instr,
    isnull,
    lit,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)

from fleetfuel.llm.conversations import TurnColumns, turn_digest
from fleetfuel.llm.edit_paths import (
    ASSISTANT,
    END,
    FLAWED,
    ROLE_TRANSITIONS,
    OTHER,
    SOUND,
    SYSTEM,
    NO_BOUNDARY,
    UNUSABLE,
    USER,
    EditCosts,
    find_min_cost_edits,
    compute_transfer_costs,
    resolve_boundary_states,
)
from fleetfuel.llm.ragged import (
    to_binary_array,
    bounds_from_sizes,
    parent_indices,
    chunk_by_size,
    to_struct_lists,
)
from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.scaling.ordering import sort_into_slices
from fleetfuel.scratch import materialize

ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
SENTENCE_TERMINATORS = (".", "!", "?")
DEFECT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_TURNS_PER_BATCH = 2**16
_CHUNK_KEY = ["conv_id", "piece"]
_VALID_TRANSITIONS = [
    (role, next_role)
    for role, next_roles in ROLE_TRANSITIONS.items()
    for next_role in next_roles
    if next_role != END
]
_PLAN_SCHEMA = (
    "cost long, audit string, kept array<struct<place: long, new_role: string>>"
)


@dataclass(frozen=True)
class RepairResult:
    """A per-conversation defect report and the repaired turns.

    Attributes:
        report: One row per ``conv_id``, with the ``gaps`` in its turn numbers; counts of ``blank``, ``duplicate`` and
            ``truncated`` turns; the count of ``illegal`` role transitions; the repair ``cost``; and the ``audit``,
            an edit script with one letter per edit: K (keep), R (reassign role), D (delete) or I (insert).
        turns: The repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text``, and the ``edit`` opcode.
    """

    report: DataFrame
    turns: DataFrame


def _flag_defects(sorted_df: DataFrame) -> DataFrame:
    """Return each turn's first matching defect (``fault``) and role ``initial``, without the full text."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1)).alias("ending")
    features_df = sorted_df.select(
        "conv_id", "turn", "place", expr("left(role, 1) AS initial"), last_char
    )
    first_seen_df = sorted_df.groupBy("conv_id", turn_digest()).agg(
        F.min("place").alias("place")
    )
    defect = (
        when(col("ending") == "", "blank")
        .when(isnull("is_first"), "duplicate")
        .when(~col("ending").isin(*SENTENCE_TERMINATORS), "truncated")
    )
    return features_df.join(
        first_seen_df.selectExpr("place", "true AS is_first"), "place", "left"
    ).withColumn("fault", defect)


def _turn_summary() -> Column:
    """Build the struct of position, role code and condition code that the planner needs for each turn."""
    initials = "".join(ROLE_NAMES[role][0] for role in sorted(ROLE_NAMES))
    role = when(
        col("initial").isin(*initials), instr(lit(initials), col("initial")) - 1
    )
    condition = (
        when(isnull("fault"), SOUND)
        .when(col("fault") == "truncated", FLAWED)
        .otherwise(UNUSABLE)
    )
    return struct(
        "place", role.otherwise(OTHER).alias("role"), condition.alias("condition")
    )


def _invalid_transition_sql(role: str, next_role: str) -> str:
    """Build a SQL predicate that is true for an invalid role transition between adjacent turns."""
    valid_sql = " OR ".join(
        f"({role} = {source} AND {next_role} = {target})"
        for source, target in _VALID_TRANSITIONS
    )
    return f"{role} IS NOT NULL AND {next_role} IS NOT NULL AND NOT ({valid_sql})"


def _split_into_chunks(faults: DataFrame, piece_turns: int) -> DataFrame:
    """Return one row per conversation chunk, with its sorted turn summaries (``outline``) and partial aggregates."""
    chunks_df = faults.groupBy(
        "conv_id", expr(f"place DIV {piece_turns}").alias("piece")
    ).agg(
        F.min("turn").alias("first_number"),
        F.max("turn").alias("last_number"),
        size(collect_set("turn")).alias("numbers"),
        *(count_if(col("fault") == defect).alias(defect) for defect in DEFECT_TYPES),
        sort_array(collect_list(_turn_summary())).alias("outline"),
    )
    invalid_count_sql = f"size(filter(outline, (own, i) -> {_invalid_transition_sql('get(outline, i - 1).role', 'own.role')})) AS illegal"
    return chunks_df.selectExpr(
        "*",
        invalid_count_sql,
        "outline[0].role AS first_role",
        "element_at(outline, -1).role AS last_role",
    )


def _repartition_chunks(chunks_df: DataFrame) -> DataFrame:
    """Repartition to an explicit count. Chunks are small but costly to plan, so data size must not set parallelism."""
    return chunks_df.repartition(
        int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *_CHUNK_KEY,
    )


def _compute_boundary_states(chunks_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the ``entry`` and ``exit`` state of each chunk in multi-chunk conversations."""

    @arrow_udf("array<long>")
    def transfer_costs_udf(summaries: pa.Array, is_last: pa.Array) -> pa.Array:
        tables = []
        for summary, is_last_chunk in zip(summaries, is_last.to_pylist()):
            _, roles, conditions = (
                field.to_numpy() for field in summary.values.flatten()
            )
            tables.append(
                compute_transfer_costs(roles, conditions, is_last_chunk, costs)
            )
        return pa.array(tables, pa.list_(pa.int64()))

    @arrow_udf("array<array<int>>")
    def boundary_states_udf(conversations: pa.Array) -> pa.Array:
        state_pairs = [
            list(
                pairwise(
                    [NO_BOUNDARY, *resolve_boundary_states(tables.as_py()), NO_BOUNDARY]
                )
            )
            for tables in conversations
        ]
        return pa.array(state_pairs, pa.list_(pa.list_(pa.int32())))

    multi_chunk_df = (
        chunks_df.groupBy("conv_id")
        .agg(count("*").alias("pieces"), F.max("piece").alias("last"))
        .filter("pieces > 1")
    )
    transfers_df = _repartition_chunks(chunks_df).join(
        chunks_df.select("conv_id", "piece").join(multi_chunk_df, "conv_id"), _CHUNK_KEY
    )
    transfers_df = transfers_df.select(
        *_CHUNK_KEY,
        transfer_costs_udf("outline", expr("piece = last")).alias("passages"),
    )
    paths_df = transfers_df.groupBy("conv_id").agg(
        expr("sort_array(collect_list(struct(piece, passages))) AS ways")
    )
    paths_df = paths_df.select(
        "conv_id", "ways.piece", boundary_states_udf("ways.passages").alias("ends")
    )
    boundaries_df = paths_df.selectExpr("conv_id", "inline(arrays_zip(piece, ends))")
    return boundaries_df.selectExpr(*_CHUNK_KEY, "ends[0] AS entry", "ends[1] AS exit")


def _plan_batch(
    costs: EditCosts,
    summaries: pa.ListArray,
    entry_states: np.ndarray,
    exit_states: np.ndarray,
) -> pa.StructArray:
    """Plan each chunk's repair. A ``kept`` turn has its source ``place`` (null if inserted) and an optional new role."""
    bounds = bounds_from_sizes(summaries.value_lengths().to_numpy())
    positions, roles, conditions = (
        field.to_numpy() for field in summaries.flatten().flatten()
    )
    edits = find_min_cost_edits(
        roles, conditions, bounds, costs, entry_states, exit_states
    )
    is_retained = edits.letters != ord("D")
    chunk_indices = parent_indices(edits.bounds)[is_retained]
    opcodes = edits.letters[is_retained]
    source_indices = pa.array(
        bounds[chunk_indices] + edits.turns[is_retained], mask=opcodes == ord("I")
    )
    role_names = pa.array([ROLE_NAMES[role] for role in sorted(ROLE_NAMES)])
    new_role = role_names.take(
        pa.array(edits.roles[is_retained], mask=opcodes == ord("K"))
    )
    plans = {
        "cost": edits.costs,
        "audit": to_binary_array(edits.letters, edits.bounds)
        .cast(pa.binary())
        .cast(pa.string()),
        "kept": to_struct_lists(
            chunk_indices,
            len(summaries),
            place=pa.array(positions).take(source_indices),
            new_role=new_role,
        ),
    }
    return pa.record_batch(plans).to_struct_array()


def _plan_repairs(faults: DataFrame, costs: EditCosts, piece_turns: int) -> DataFrame:
    @arrow_udf(_PLAN_SCHEMA)
    def repair_plan_udf(
        summaries: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        entry_states, exit_states = (
            states.fill_null(NO_BOUNDARY).to_numpy()
            for states in (entry_states, exit_states)
        )
        batches = chunk_by_size(
            summaries.value_lengths().to_numpy() + 1, _TURNS_PER_BATCH
        )
        return pa.concat_arrays(
            [
                _plan_batch(
                    costs, summaries[batch], entry_states[batch], exit_states[batch]
                )
                for batch in batches
            ]
        )

    chunks_df = materialize(_split_into_chunks(faults, piece_turns), "pieces")
    plans_df = _repartition_chunks(chunks_df).join(
        _compute_boundary_states(chunks_df, costs), _CHUNK_KEY, "left"
    )
    plans_df = plans_df.withColumn("plan", repair_plan_udf("outline", "entry", "exit"))
    return plans_df.selectExpr(
        "* EXCEPT (outline, entry, exit, plan)", "plan.*", "size(plan.kept) AS n_kept"
    )


def _build_report(plans_df: DataFrame, extra_ids_df: DataFrame | None) -> DataFrame:
    """Aggregate chunk metrics per conversation, including gaps and invalid transitions across chunk boundaries."""
    chunks_df = plans_df.drop("kept")
    if extra_ids_df is not None:
        chunks_df = chunks_df.unionByName(
            extra_ids_df.distinct(), allowMissingColumns=True
        )
    window_sql = "OVER (PARTITION BY conv_id ORDER BY piece)"
    lag_exprs = (
        f"lag(last_{name}) {window_sql} AS {name}_before" for name in ("role", "number")
    )
    expected_count_sql = "CAST(max(last_number) AS decimal(20)) - min(first_number) + 1"
    distinct_count_sql = "sum(numbers) - count_if(first_number = number_before)"
    agg_exprs = (
        f"try_cast(coalesce({expected_count_sql} - ({distinct_count_sql}), 0) AS long) AS gaps",
        *(f"coalesce(sum({defect}), 0) AS {defect}" for defect in DEFECT_TYPES),
        f"coalesce(sum(illegal), 0) + count_if({_invalid_transition_sql('role_before', 'first_role')}) AS illegal",
        "coalesce(sum(cost), 0) AS cost",
        "array_join(sort_array(collect_list(struct(piece, audit))).audit, '') AS audit",
    )
    return (
        chunks_df.selectExpr("*", *lag_exprs)
        .groupBy("conv_id")
        .agg(*map(expr, agg_exprs))
    )


def _apply_repair_plans(plans_df: DataFrame, sorted_df: DataFrame) -> DataFrame:
    offsets_df = plans_df.selectExpr(
        *_CHUNK_KEY,
        "sum(n_kept) OVER (PARTITION BY conv_id ORDER BY piece) - n_kept AS offset",
    )
    planned_df = plans_df.join(offsets_df, _CHUNK_KEY).selectExpr(
        "conv_id", "offset", "posexplode(kept) AS (position, kept)"
    )
    planned_df = planned_df.selectExpr("conv_id", "offset + position AS turn", "kept.*")
    inserted_df = planned_df.filter("place IS NULL").selectExpr(
        "conv_id", "turn", "new_role", "''", "'I'"
    )
    edit_sql = "if(new_role IS NULL, 'K', 'R') AS edit"
    retained_df = planned_df.join(sorted_df.select("place", "role", "text"), "place")
    return retained_df.selectExpr(
        "conv_id", "turn", "coalesce(new_role, role) AS role", "text", edit_sql
    ).union(inserted_df)


def repair_conversations(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
    piece_turns: int = 2**14,
) -> RepairResult:
    """Repair the conversations in ``turns_df``. Those listed in ``conversations_df`` are reported even if empty.

    Each turn is flagged with its first matching defect: blank if it has only ASCII whitespace, duplicate if an earlier
    turn has the same role and full text, and truncated if it does not end with a sentence terminator. Blank and
    duplicate turns are always deleted. Other turns may be kept, deleted or reassigned to the user or assistant role,
    and an empty user or assistant turn may be inserted anywhere. Roles are identified by their first letter. Cost ties
    are broken by the lexicographically smallest edit script (``audit``).

    Turns are ordered by turn number (nulls first), then role, then text, so repeated rows count as duplicates. A null
    role or text is treated as empty. Null turn numbers do not create gaps, and ``gaps`` is null on 64-bit overflow.
    Rows with a null conversation ID and extra columns are ignored, and empty input produces empty output. An empty
    conversation is reported with zero counts and no edits.

    ``piece_turns`` is the maximum number of turns per chunk. It bounds planning memory and does not affect the result.
    """
    sorted_df = sort_into_slices(
        columns.turns(turns_df), ["conv_id", "turn", "role", "text"]
    )
    plans_df = run_and_checkpoint(
        turns_df.sparkSession,
        "repair-plans",
        partial(_plan_repairs, _flag_defects(sorted_df), costs, piece_turns),
    )
    report_df = _build_report(
        plans_df, None if conversations_df is None else columns.ids(conversations_df)
    )
    return RepairResult(report_df, _apply_repair_plans(plans_df, sorted_df))
