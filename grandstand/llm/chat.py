"""Format conversations as training windows within a token budget.

Prefix sums of token counts give each turn an offset, and offsets are bucketed into fixed-size
cells. Turns that start in the same cell form a window's new turns. They are preceded by the system
turn and as many earlier turns as fit the history budget, all excluded from the loss. No Python
runs on executors, and no task needs all turns of a conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grandstand.llm.chat_template import TURN_END, escape, turn_header
from grandstand.llm.columns import document_text, floor_div, array_sum

SYSTEM, ASSISTANT = "system", "assistant"
MARKER_TOKENS = 4
TURNS_PER_SLICE_BITS = 12
CELLS_PER_BAND = 64
# Approximate a subword tokenizer: a token is up to four letters or one other non-space character.
TOKEN_ESTIMATE_PATTERN = r"\p{L}{1,4}|\S"


def format_chats(
    turns: DataFrame,
    token_budget: int = 2048,
    history_budget: int = 512,
    token_count: Column | None = None,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    `token_count` is the number of tokens in a row's text. It is estimated by default; pass a
    column of exact counts if available. Each output window has:

    - `conv_id`, and `first_turn`, the zero-based index of its first new turn in the conversation;
    - `text`, rendered with the chat template, and its `n_tokens`;
    - `n_repeated`, the number of leading turns repeated from an earlier window;
    - `loss_spans`, the zero-based `start` and `length` of each new assistant text, in code points.

    Every turn is new in exactly one window. A system turn is repeated in each window if it is the
    first turn. Turns are never split, so a window exceeds `token_budget` only if a single turn does
    not fit alongside the system turn, or the system turn uses over three quarters of the budget.

    Null roles and texts are treated as empty. Rows with a null `conv_id` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= history_budget < token_budget:
        raise ValueError(
            "The history must be smaller than the budget, and not negative"
        )
    if token_count is None:
        token_count = F.regexp_count(document_text(), F.lit(TOKEN_ESTIMATE_PATTERN))
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    normalised_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.shiftright(turn_number, TURNS_PER_SLICE_BITS).alias("slice"),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        document_text(),
        (F.greatest(token_count.cast("long"), F.lit(0)) + MARKER_TOKENS).alias(
            "tokens"
        ),
    )
    slices = _with_cell_size(
        _compute_slice_offsets(normalised_turns), token_budget, history_budget
    )
    window_turns = _collect_window_turns(
        _assign_candidate_windows(_with_token_offsets(normalised_turns, slices))
    )
    needs_system_turn = F.col("system").isNotNull() & (F.col("first_turn") > 0)
    output_turns = F.when(
        needs_system_turn, F.array_prepend("turns", F.col("system"))
    ).otherwise(F.col("turns"))
    windows = window_turns.join(
        _replicate_system_turns(slices), ["conversation", "band"], "left"
    )
    return _render_windows(windows.withColumn("turns", output_turns))


def _compute_slice_offsets(turns: DataFrame) -> DataFrame:
    """Compute each slice's turn and token offsets, and its conversation's total and system tokens."""
    system_text = F.when(F.col("role") == SYSTEM, F.col("text")).alias("text")
    slice_totals = turns.groupBy("conversation", "slice").agg(
        F.count("*").alias("n_turns"),
        F.sum("tokens").alias("n_tokens"),
        F.min(F.struct("turn", "role", system_text, "tokens")).alias("opening"),
    )
    running_frame = Window.partitionBy("conversation").orderBy("slice")
    full_frame = running_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    system_tokens = F.when(
        F.col("opening.role") == SYSTEM, F.col("opening.tokens")
    ).otherwise(0)
    return slice_totals.select(
        "conversation",
        "slice",
        "opening",
        (F.sum("n_turns").over(running_frame) - F.col("n_turns")).alias("turns_before"),
        (F.sum("n_tokens").over(running_frame) - F.col("n_tokens")).alias(
            "tokens_before"
        ),
        F.sum("n_tokens").over(full_frame).alias("all_tokens"),
        F.first(system_tokens).over(full_frame).alias("system_tokens"),
    )


def _with_cell_size(
    slices: DataFrame, token_budget: int, history_budget: int
) -> DataFrame:
    """Add `room`, the capacity left after the system turn, and `stride`, that minus the overlap."""
    capacity = F.col("room")
    fits_one_window = F.col("fits_whole")
    overlap = F.when(fits_one_window, 0).otherwise(
        F.least(F.lit(history_budget), floor_div(capacity, 2))
    )
    return (
        slices.withColumn("fits_whole", F.col("all_tokens") <= token_budget)
        .withColumn(
            "room",
            F.greatest(
                token_budget - F.col("system_tokens"), F.lit(max(token_budget // 4, 1))
            ),
        )
        .withColumn("stride", capacity - overlap)
    )


def _replicate_system_turns(slices: DataFrame) -> DataFrame:
    """Replicate the `system` turn once per `band` for conversations that need multiple windows."""
    last_band = floor_div(F.col("all_tokens"), F.col("stride") * CELLS_PER_BAND)
    return slices.filter(
        "turns_before = 0 AND system_tokens > 0 AND NOT fits_whole"
    ).select(
        "conversation",
        F.explode(F.sequence(F.lit(0), last_band)).alias("band"),
        _turn_struct(F.col("opening"), is_new=F.lit(False)).alias("system"),
    )


def _with_token_offsets(turns: DataFrame, slices: DataFrame) -> DataFrame:
    """Add each turn's index (`place`) and `start`/`end` token offsets, not counting the system turn."""
    turn_order = Window.partitionBy("conversation", "slice").orderBy(
        "turn", "role", "text", "tokens"
    )
    running_tokens = F.sum("tokens").over(
        turn_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        turns.join(slices.drop("opening"), ["conversation", "slice"])
        .withColumns(
            {
                "place": F.col("turns_before") + F.row_number().over(turn_order) - 1,
                "end": F.col("tokens_before") + running_tokens - F.col("system_tokens"),
            }
        )
        .withColumn("start", F.greatest(F.col("end") - F.col("tokens"), F.lit(0)))
    )


def _assign_candidate_windows(turns: DataFrame) -> DataFrame:
    """Explode each turn into its primary `window` (`is_new`) and any that may use it as history.

    Cell `c` maps to window `2c`. If its last turn overflows the budget, that turn goes to a
    separate window, `2c + 1`. All windows in a `band` of cells are assembled in the same task.
    """
    start, end, capacity, stride, cell = map(
        F.col, ("start", "end", "room", "stride", "cell")
    )
    overflows = (end > cell * stride + capacity) & (start > cell * stride)
    primary_window = 2 * cell + overflows.cast("int")
    in_next_overlap = start >= (cell + 1) * stride - (capacity - stride)
    last_window = F.when(in_next_overlap, 2 * cell + 3).otherwise(2 * cell + 1)
    return (
        turns.withColumn("cell", floor_div(start, stride))
        .withColumn(
            "last",
            F.when(F.col("fits_whole") | (end == 0), primary_window).otherwise(
                last_window
            ),
        )
        .select(
            "*",
            F.posexplode(F.sequence(primary_window, "last")).alias(
                "distance", "window"
            ),
        )
        .withColumn("is_new", F.col("distance") == 0)
        .withColumn("band", floor_div(F.col("window"), 2 * CELLS_PER_BAND))
        .repartition("conversation", "band")
    )


def _collect_window_turns(candidates: DataFrame) -> DataFrame:
    """Collect each window's new turns, and the history that fits the budget, into `turns`."""
    start, end, capacity, stride, is_new = map(
        F.col, ("start", "end", "room", "stride", "is_new")
    )
    candidate_turn = F.struct("place", "start", "role", "text", "tokens", "is_new")
    windows = candidates.groupBy(
        "conversation", "band", "window", "room", "stride"
    ).agg(
        F.sort_array(F.collect_list(candidate_turn)).alias("offered"),
        F.min(F.when(is_new, F.col("place"))).alias("first_turn"),
        F.min(F.when(is_new, start)).alias("start"),
        F.max(F.when(is_new, end)).alias("end"),
    )
    history_start = F.greatest(start - (capacity - stride), end - capacity)
    selected_turns = F.filter(
        "offered", lambda turn: turn["is_new"] | (turn["start"] >= history_start)
    )
    return windows.filter(F.col("first_turn").isNotNull()).select(
        "conversation",
        "band",
        "first_turn",
        F.transform(
            selected_turns, lambda turn: _turn_struct(turn, turn["is_new"])
        ).alias("turns"),
    )


def _turn_struct(turn: Column, is_new: Column) -> Column:
    return F.struct(
        turn_header(turn["role"]).alias("header"),
        escape(turn["text"]).alias("body"),
        turn["tokens"].alias("tokens"),
        is_new.alias("is_new"),
        (is_new & (turn["role"] == ASSISTANT)).alias("is_target"),
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    def build_mask_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def update_mask_state(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["is_target"], F.array_append(acc["spans"], span))
        return build_mask_state(
            start + length + len(TURN_END), spans.otherwise(acc["spans"])
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(TURN_END))

    initial_state = build_mask_state(
        F.lit(0), F.array().cast("array<struct<start int, length int>>")
    )
    return windows.select(
        "conversation.conv_id",
        "first_turn",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        array_sum(F.col("turns.tokens")).alias("n_tokens"),
        F.size(F.filter("turns", lambda turn: ~turn["is_new"])).alias("n_repeated"),
        F.aggregate("turns", initial_state, update_mask_state)["spans"].alias(
            "loss_spans"
        ),
    )
