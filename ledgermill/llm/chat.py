"""Convert chat logs to training text using only built-in DataFrame functions.

Services often log the whole conversation again after every reply. These snapshots are detected with rolling prefix
hashes and dropped before rendering, so that early turns aren't overrepresented in training.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import fill_null, make_struct
from ledgermill.llm.bloom import BloomFilteredTable
from ledgermill.operators.keyed import lacking
from ledgermill.operators.ordered import (
    with_window_aggregates,
    running_count,
    running_sum,
)

UNKNOWN_ROLE = "unknown"
# Far more turns than fit in any context window. This limit only prevents a runaway log from producing an oversized row.
TURNS_PER_PART = 10_000
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: Collection[str] = ("assistant",)

    def defuse(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space after their first character, to prevent turn injection."""
        for marker in (
            self.opening.strip(),
            self.separator.strip(),
            self.closing.strip(),
        ):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


CHATML = ChatTemplate()


def _normalize_turns(turns: DataFrame) -> DataFrame:
    filled = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        fill_null("role", UNKNOWN_ROLE).alias("role"),
        fill_null("text", "").alias("text"),
    )
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    sort_key = make_struct(
        unnumbered=F.isnull("turn"), turn=F.col("turn"), digest=digest
    )
    return filled.select("conv_id", sort_key.alias("slot"), "role", "text")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's position (``place``) and its 128-bit conversation prefix hashes.

    ``before`` excludes the turn and ``through`` includes it. A prefix hash is the sum of its turn hashes, each salted
    with its position. Running sums can be computed in chunks, so even one huge conversation is spread over many tasks.
    """
    numbered = with_window_aggregates(
        turns.select("conv_id", "slot").distinct(),
        ["conv_id"],
        ["slot"],
        place=running_count(),
    )
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "place", "slot.digest").cast("decimal(20,0)")
        for half in _HASH_HALVES
    }
    prefix_sums = with_window_aggregates(
        numbered,
        ["conv_id"],
        ["place"],
        **{half: running_sum(turn_hashes[half]) for half in _HASH_HALVES},
    )
    exclusive_hash = make_struct(
        **{
            half: (F.col(half) - turn_hashes[half]).cast("decimal(38,0)")
            for half in _HASH_HALVES
        }
    )
    inclusive_hash = make_struct(
        **{half: F.col(half).cast("decimal(38,0)") for half in _HASH_HALVES}
    )
    return prefix_sums.select(
        "conv_id",
        "slot",
        "place",
        exclusive_hash.alias("before"),
        inclusive_hash.alias("through"),
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    conversations = prefixes.groupBy("conv_id").agg(
        F.max_by("through", "place").alias("hash"), F.max("place").alias("n_turns")
    )
    deduplicated = conversations.groupBy("hash", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("place > 1").selectExpr("before AS hash")
    return lacking(deduplicated, proper_prefixes, ["hash"]).select(
        "conv_id", "n_turns", "n_copies"
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the conversations in ``turns`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    The result has ``conv_id``, ``n_turns`` and ``n_copies``; among duplicates, the smallest id is kept. Conversations
    are compared by their sequence of roles and texts, not by turn numbers. Extra columns and rows with a null
    ``conv_id`` are ignored, and duplicate rows count once. Null roles become "unknown" and null texts become empty.
    Null turn numbers sort last, and ties are broken by digest.
    """
    return _filter_maximal(_prefix_hashes(_normalize_turns(turns)))


def _with_part_no(
    turns: DataFrame, prefixes: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add ``part_no``. The lookup only shuffles turns beyond a conversation's first part."""
    turn_key = F.struct("conv_id", "slot")
    part_numbers = prefixes.select(
        turn_key.alias("turn"), F.ceil(F.col("place") / turns_per_part).alias("part_no")
    )
    joined = BloomFilteredTable(part_numbers.filter("part_no > 1"), "turn").look_up(
        turns, turn_key
    )
    return joined.selectExpr("row.*", "coalesce(match.part_no, 1) AS part_no")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations selected by :func:`find_maximal_conversations` without truncating any turn.

    Adds ``text`` and ``trained_spans``: the zero-based, half-open character ranges of the trained roles' texts,
    including closing markers. Each conversation is one row with ``part_no`` 1. Those longer than ``turns_per_part``
    turns continue in additional rows, each a well-formed transcript. Empty input produces an empty result.

    Texts are shuffled once. A Bloom filter on the selected ids drops nearly all snapshot texts before the shuffle.
    """
    turns = _normalize_turns(turns)
    prefixes = _prefix_hashes(turns)
    maximal = BloomFilteredTable(_filter_maximal(prefixes), "conv_id")
    parts = maximal.rows.withColumn(
        "part_no",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("n_turns") / turns_per_part))),
    )
    rendered_turn = make_struct(
        slot="slot",
        head=F.concat(
            F.lit(template.opening),
            template.defuse(F.col("role")),
            F.lit(template.separator),
        ),
        body=F.concat(template.defuse(F.col("text")), F.lit(template.closing)),
        trained=F.col("role").isin(*template.trained_roles),
    )
    return (
        _with_part_no(maximal.possible(turns, "conv_id"), prefixes, turns_per_part)
        .groupBy("conv_id", "part_no")
        .agg(F.sort_array(F.collect_set(rendered_turn)).alias("pieces"))
        .join(parts.hint("shuffle_hash"), ["conv_id", "part_no"])
        .withColumn(
            "text",
            F.array_join(
                F.transform("pieces", lambda turn: F.concat(turn.head, turn.body)), ""
            ),
        )
        .withColumn("trained_spans", _trained_spans(F.col("pieces")))
        .drop("pieces")
    )


def _trained_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn.head)
        end = start + F.length(turn.body)
        updated_spans = F.array_append(acc["spans"], make_struct(start=start, end=end))
        return make_struct(
            end=end, spans=F.when(turn.trained, updated_spans).otherwise(acc["spans"])
        )

    initial = make_struct(end=F.lit(0), spans=F.array()).cast(
        "struct<end: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(
        rendered_turns, initial, accumulate_spans, lambda acc: acc["spans"]
    )
