"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

Turns are grouped into passages of bounded size. ``turn_edits`` finds the minimum-cost edits from a
one-character mark per turn, so no text is sent to Python workers. Nearly all conversations fit in
one passage and are shuffled once. Longer ones are range-partitioned and sorted across tasks. Each
of their passages is solved for all entry and exit states, and a second search over those results
selects the best overall path.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    repeat,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from flightmart.llm.turn_edits import (
    END,
    END_MARK,
    MUST_GO,
    OTHER_ROLE,
    START,
    EditCosts,
    EditPath,
    decode_edits,
    lightest_way,
    find_boundary_states,
    find_edit_paths,
)
from flightmart.operators.joins import join_skewed
from flightmart.operators.ranking import flag_later_duplicates
from flightmart.sources.scratch import materialize, materialize_result
from flightmart.sources.shipping import ship_package

# Turn and byte limits per passage. The turn that reaches the byte limit is the last one included.
PASSAGE_TURNS, PASSAGE_BYTES = 512, 4 * 2**20
# Length of the text prefix used in the range partitioning key for long conversations.
SPLIT_THRESHOLD_CHARS = 256

VALID_ROLE_PAIRS = ("su", "ua", "au")
VISIBLE_CHARACTER = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
# The difference between two turn numbers can overflow a long.
WIDE_DECIMAL = "decimal(20, 0)"

PLAN_DDL = "struct<cost long, edits array<struct<edit string, row int, role string>>>"


@dataclass(frozen=True)
class Repair:
    """Materialized repair results, one row per passage, ordered by ``passage`` per ``conv_id``.

    ``repaired`` is the array of repaired turns. ``is_whole`` is true if the passage covers its
    entire conversation.
    """

    passages: DataFrame

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts, repair ``cost`` and ``audit``.

        ``gaps`` counts missing turn numbers between the first and last turn, and is null if the
        count overflows a long. ``blank``, ``duplicate`` and ``truncated`` count turns by their
        first matching fault. ``illegal`` counts invalid role transitions between adjacent turns.
        """
        summaries = sort_array(
            collect_list(struct("passage", "first", "last", "audit"))
        )
        metric_cols = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        totals = self.passages.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in metric_cols),
            summaries.alias("outline"),
        )
        boundary_counts = _check_run_boundaries(
            col("outline.last"), col("outline.first")
        )
        return totals.withColumns(
            {
                "gaps": (col("gaps") + boundary_counts["gaps"]).try_cast("long"),
                "illegal": col("illegal") + boundary_counts["illegal"],
                "audit": array_join("outline.audit", ""),
            }
        ).drop("outline")

    def turns(self) -> DataFrame:
        """Return the repaired turns with zero-based ``position``, ``edit`` and original ``turn``.

        Inserted turns have empty text and a null ``turn``.
        """
        window = Window.partitionBy("conv_id").orderBy("passage")
        offset = F.sum("n_repaired").over(window) - col("n_repaired")
        whole_df = self.passages.filter("is_whole")
        split_df = self.passages.filter("NOT is_whole")
        offsets = split_df.select("passage", offset.alias("offset"))
        with_offsets = split_df.join(offsets, "passage").unionByName(
            whole_df.withColumn("offset", lit(0))
        )
        turns = with_offsets.select("conv_id", "offset", posexplode("repaired"))
        return turns.select(
            "conv_id", (col("offset") + col("pos")).alias("position"), "col.*"
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None, passage_turns: int = PASSAGE_TURNS
) -> Repair:
    """Apply minimum-cost edits so each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are ordered by turn number (nulls first), role and text. A turn is blank if it has no
    visible character, a duplicate if an earlier turn has the same role and text, and truncated if
    it lacks sentence-ending punctuation. Blank turns, duplicate turns and extra copies of a row
    are always deleted. The audit string has one letter per Keep, Rerole, Delete and Insert. Ties
    in cost are broken by taking the first audit string in ASCII order.

    Null roles and texts are treated as empty strings. Rows with a null ``conv_id`` form a single
    conversation, and empty input yields no conversations. ``passage_turns`` only affects how the
    work is distributed.
    """
    ship_package(turns.sparkSession)
    costs = costs or EditCosts()
    turns = turns.select(
        to_json(struct("conv_id")).alias("conversation"),
        "conv_id",
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def build_repaired_passages() -> DataFrame:
        is_long = (count("*") > passage_turns) | (
            F.sum(octet_length("text")) > PASSAGE_BYTES
        )
        size_flags = turns.groupBy("conversation").agg(is_long.alias("is_long"))
        long_conv_keys = materialize(
            size_flags.filter("is_long").select("conversation")
        )
        passages = _build_whole_passages(
            join_skewed(turns, long_conv_keys, "conversation", "left_anti")
        )
        if not long_conv_keys.isEmpty():
            long_conv_turns = join_skewed(
                turns, long_conv_keys, "conversation", "left_semi"
            )
            passages = passages.unionByName(
                _with_boundary_states(
                    _split_long_conversations(long_conv_turns, passage_turns), costs
                )
            )
        return _repair_passages(passages, costs)

    return Repair(materialize_result(build_repaired_passages))


def _build_whole_passages(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged = turns.repartition("conversation").withColumns(
        {
            "is_repeat": row_number().over(dedup_window) > 1,
            "copies": lit(1).cast("long"),
            "place": lit(0).cast("long"),
        }
    )
    states = {"entry": lit(START), "exit": lit(END), "is_whole": lit(True)}
    return _collect_turns(flagged).withColumns(states)


def _split_long_conversations(turns: DataFrame, passage_turns: int) -> DataFrame:
    """Split long conversations into materialized passages.

    Identical rows are deduplicated, with their count stored in ``copies``.
    """
    sort_cols = "conversation", "turn", "role"
    sorted_turns = materialize(
        turns.groupBy(turns.columns)
        .agg(count("*").alias("copies"))
        .repartitionByRange(*sort_cols, F.left("text", lit(SPLIT_THRESHOLD_CHARS)))
        .sortWithinPartitions(*sort_cols, "text")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("said", sha2(to_json(struct("conversation", "role", "text")), 256))
    )
    run_window = Window.partitionBy("conversation", "run").orderBy("place")
    byte_offset = F.sum(octet_length("text")).over(run_window) - octet_length("text")
    chunked_turns = (
        flag_later_duplicates(sorted_turns, "said", "place", lit(True), "is_repeat")
        .withColumn("run", col("place") - col("place") % passage_turns)
        .withColumn("piece", floor(byte_offset / PASSAGE_BYTES))
    )
    return materialize(_collect_turns(chunked_turns, "run", "piece"))


def _collect_turns(turns: DataFrame, *passage_keys: str) -> DataFrame:
    """Aggregate to one row per passage, with its sorted ``turns`` and their ``marks``."""
    text = col("text")
    fault = col("fault")
    initial = col("initial")
    turns = turns.withColumns(
        {
            "initial": F.left("role", lit(1)),
            "fault": when(~text.rlike(VISIBLE_CHARACTER), "blank")
            .when(col("is_repeat"), "duplicate")
            .when(~text.rlike(SENTENCE_END), "truncated")
            .otherwise("none"),
        }
    )
    role = when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    mark = when(fault == "none", role).when(fault == "truncated", upper(role))
    mark = mark.otherwise(MUST_GO).alias("mark")
    turn = struct("turn", "role", "text", "is_repeat", "copies", initial, fault, mark)
    return (
        turns.groupBy("conversation", "conv_id", *passage_keys)
        .agg(
            F.min("place").alias("passage"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .select(
            "conv_id", "passage", "turns", array_join("turns.mark", "").alias("marks")
        )
    )


def _with_boundary_states(passages: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each passage's entry and exit states on its conversation's minimum-cost edit path."""

    @arrow_udf("array<array<long>>")
    def find_candidate_paths(marks: pa.Array) -> pa.Array:
        sorted_paths = (
            sorted(find_edit_paths(m, costs), key=lambda p: p.audit)
            for m in marks.to_pylist()
        )
        candidates = [
            [(path.cost, path.entry, path.exit) for path in paths]
            for paths in sorted_paths
        ]
        return pa.array(candidates, pa.list_(pa.list_(pa.int64())))

    @arrow_udf("array<int>")
    def select_states(candidates: pa.Array) -> pa.Array:
        conversations = (
            [
                [EditPath(cost, "", entry, exit) for cost, entry, exit in paths]
                for paths in conv_paths.as_py()
            ]
            for conv_paths in candidates
        )
        return pa.array(
            [find_boundary_states(c, costs) for c in conversations],
            pa.list_(pa.int32()),
        )

    passage_paths = sort_array(collect_list(struct("passage", "ways"))).alias("outline")
    boundary_states = (
        passages.withColumn("ways", find_candidate_paths("marks"))
        .groupBy("conv_id")
        .agg(passage_paths)
        .select("outline.passage", select_states("outline.ways").alias("states"))
        .withColumn("entry", F.slice("states", 1, size("passage")))
        .withColumn("exit", F.slice("states", 2, size("passage")))
        .select(inline(arrays_zip("passage", "entry", "exit")))
    )
    return passages.join(materialize(boundary_states), "passage").withColumn(
        "is_whole", lit(False)
    )


def _repair_passages(passages: DataFrame, costs: EditCosts) -> DataFrame:
    """Find and apply the minimum-cost edits between each passage's entry and exit states.

    Extra copies of a row are deleted immediately after it. The cost is the same wherever the
    insertions are placed, and this order gives the lexicographically smallest audit string.
    """

    @arrow_udf(PLAN_DDL)
    def plan_edits(marks: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        solver_args = zip(
            marks.to_pylist(), entries.to_pylist(), exits.to_pylist(), strict=True
        )
        best_paths = [lightest_way(*args, costs) for args in solver_args]
        edit_type = pa.struct(
            {"edit": pa.string(), "row": pa.int32(), "role": pa.string()}
        )
        plan_type = pa.struct({"cost": pa.int64(), "edits": pa.list_(edit_type)})
        return pa.array(
            [(path.cost, list(decode_edits(path))) for path in best_paths], plan_type
        )

    def get_source_turn(step: Column) -> Column:
        return when(step["edit"] != "I", get("turns", step["row"]))

    def build_audit_codes(step: Column) -> Column:
        extra_copies = zeroifnull(get_source_turn(step)["copies"] - 1).cast("int")
        return concat(step["edit"], repeat(lit("D"), extra_copies))

    def apply_edit(step: Column) -> Column:
        return struct(
            coalesce(step["role"], get_source_turn(step)["role"]).alias("role"),
            coalesce(get_source_turn(step)["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
            get_source_turn(step)["turn"].alias("turn"),
        )

    def get_boundary_turn(index: int) -> Column:
        turn = element_at("turns", index)
        return struct(turn["turn"].alias("turn"), turn["initial"].alias("initial"))

    def count_faults(fault: str) -> Column:
        return _sum_over_turns(lambda turn: (turn["fault"] == fault).cast("long"))

    marks = concat("marks", when(col("exit") == END, END_MARK).otherwise(""))
    n_extra_copies = _sum_over_turns(lambda turn: turn["copies"] - 1)
    n_blank = _sum_over_turns(
        lambda turn: when(turn["fault"] == "blank", turn["copies"]).otherwise(0)
    )
    boundary_counts = _check_run_boundaries(col("turns"), col("turns"))
    non_delete_edits = F.filter("plan.edits", lambda step: step["edit"] != "D")
    return passages.withColumn("plan", plan_edits(marks, "entry", "exit")).select(
        "conv_id",
        "passage",
        "is_whole",
        get_boundary_turn(1).alias("first"),
        get_boundary_turn(-1).alias("last"),
        boundary_counts["gaps"].alias("gaps"),
        n_blank.alias("blank"),
        (
            count_faults("duplicate") + n_extra_copies - n_blank + count_faults("blank")
        ).alias("duplicate"),
        count_faults("truncated").alias("truncated"),
        (boundary_counts["illegal"] + n_extra_copies).alias("illegal"),
        (col("plan.cost") + costs.delete * n_extra_copies).alias("cost"),
        array_join(transform("plan.edits", build_audit_codes), "").alias("audit"),
        size(non_delete_edits).alias("n_repaired"),
        transform(non_delete_edits, apply_edit).alias("repaired"),
    )


def _sum_over_turns(value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "turns", lit(0).cast("long"), lambda acc, turn: acc + value_fn(turn)
    )


def _check_run_boundaries(last_turns: Column, first_turns: Column) -> dict[str, Column]:
    """Count missing turn numbers and invalid role transitions between consecutive runs of turns."""
    next_turns = F.slice(first_turns, 2, size(first_turns))

    def count_missing_turns(left: Column, right: Column) -> Column:
        return greatest(right["turn"].cast(WIDE_DECIMAL) - left["turn"] - 1, lit(0))

    role_pairs = zip_with(
        last_turns, next_turns, lambda a, b: concat(a["initial"], b["initial"])
    )
    gaps = zip_with(last_turns, next_turns, count_missing_turns)
    return {
        "gaps": aggregate(
            gaps, lit(0).cast(WIDE_DECIMAL), lambda acc, n: (acc + n).cast(WIDE_DECIMAL)
        ),
        "illegal": size(
            F.filter(role_pairs, lambda pair: ~pair.isin(*VALID_ROLE_PAIRS))
        ),
    }
