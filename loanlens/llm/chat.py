"""Convert chat logs to training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request stores each conversation once per turn. A rolling hash
identifies every prefix of every conversation, and an anti-join drops conversations that are a prefix of another. This
step shuffles only hashes; the texts are shuffled at most once, for rendering.

Conversations are processed in parts: a band (range) of turn numbers, or a slot (hash bucket) within one turn number
when many turns share it. A prefix hash is the XOR of each turn hashed with its position, so a part depends only on the
total length and hash of the preceding parts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.lookups import HOT_KEYS, prefilter_by_keys
from loanlens.workspace import stage, staging

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

BAND = ["conv_id", "band"]
PART = ["conv_id", "place"]
HASH_HALVES = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape each marker with a space after its first character, so logged text cannot open or close a turn."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Prefix-deduplicate and render the conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns`` (per conversation), ``n_copies`` (times it was logged in full), ``text``
    and ``trained_spans`` (half-open character ranges of the trained roles' messages, including the closing marker).
    Each conversation yields one row unless its turn numbers reach ``turns_per_part`` or its turn count exceeds it. It
    is then split into parts numbered from zero, whose texts concatenate to the full conversation.

    Conversations are compared by their ordered roles and texts, regardless of turn numbering. Among duplicates, the
    smallest id is kept. Duplicate rows count once. Null turn numbers sort first, and ties are broken by role and a hash
    of the text. A null role becomes ``unknown``, and a null text becomes empty. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn_number = F.col("turn").cast("long")
    messages_df = turns_df.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.floor(F.greatest(turn_number, F.lit(0)) / turns_per_part).alias("band"),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        text.alias("text"),
    )
    keyed_df = _with_part_keys(messages_df, turns_per_part)
    deduped_df = _drop_prefix_conversations(keyed_df)
    unique_turns = F.collect_set(F.struct("turn", "role", "text"))
    sorted_turns = F.sort_array(
        F.transform(
            unique_turns, lambda turn: _sort_key(turn).withField("text", turn["text"])
        )
    )
    parts_df = (
        prefilter_by_keys(keyed_df, deduped_df, "conv_id")
        .groupBy(PART)
        .agg(sorted_turns.alias("messages"))
    )
    return _render(parts_df.join(deduped_df, PART), template)


def _sort_key(message: Column | DataFrame) -> Column:
    """Build a turn's sort key: turn number, role, and a ``digest`` of its role and text."""
    digest = F.struct(
        *[
            F.xxhash64(F.lit(half), message["role"], message["text"]).alias(half)
            for half in HASH_HALVES
        ]
    )
    return F.struct(
        message["turn"].alias("turn"),
        message["role"].alias("role"),
        digest.alias("digest"),
    )


def _with_part_keys(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``place``, a part key that sorts in turn order. The most skewed bands are split into slots."""
    digest = _sort_key(messages_df)["digest"]
    oversized_bands_df = (
        messages_df.groupBy(BAND).count().where(F.col("count") > turns_per_part)
    )
    top_bands_df = oversized_bands_df.orderBy(F.desc("count"), *BAND).limit(HOT_KEYS)
    skewed_bands_df = stage(
        messages_df.select(*BAND, "turn", digest.alias("digest"))
        .join(F.broadcast(top_bands_df), BAND, "left_semi")
        .groupBy(*BAND, "turn")
        .agg(F.count_distinct("digest").alias("ties"))
        .groupBy(BAND)
        .agg(
            F.sum("ties").alias("size"),
            F.ceil(F.max("ties") / turns_per_part).alias("n_slots"),
        )
        .where(F.col("size") > turns_per_part)
    )
    slot = F.struct(
        "turn",
        "role",
        F.floor((digest["high"] / 2.0**64 + 0.5) * F.col("n_slots")).alias("share"),
    )
    part_key = F.struct("band", F.when(F.isnotnull("n_slots"), slot).alias("slot"))
    return messages_df.join(F.broadcast(skewed_bands_df), BAND, "left").withColumn(
        "place", part_key
    )


def _drop_prefix_conversations(messages_df: DataFrame) -> DataFrame:
    """Deduplicate conversations, drop any that are a proper prefix of another, and return the remaining parts."""
    digests = F.sort_array(F.collect_set(_sort_key(messages_df)))["digest"]
    hash_aggs = {half: F.bit_xor(F.element_at(half, -1)) for half in HASH_HALVES}
    with staging(messages_df.sparkSession) as materialize:
        parts_df = materialize(
            messages_df.groupBy(PART)
            .agg(digests.alias("digests"))
            .withColumn("size", F.size("digests"))
        )
        offsets_df = _with_preceding_totals(parts_df, {"turns_before": F.sum("size")})
        hashed_df = materialize(
            offsets_df.withColumns(
                {half: _rolling_hashes(half) for half in HASH_HALVES}
            ).drop("digests")
        )

        # Each turn yields one proper prefix: the turns that precede it.
        cumulative_df = _with_preceding_totals(
            hashed_df, {f"{half}_before": agg for half, agg in hash_aggs.items()}
        )
        prefix_hashes = [
            F.col("col")[half].bitwiseXOR(F.col(f"{half}_before")).alias(half)
            for half in HASH_HALVES
        ]
        prefixes_df = (
            cumulative_df.select(
                "*", F.posexplode(F.slice(F.arrays_zip(*HASH_HALVES), 1, F.col("size")))
            )
            .select(
                (F.col("turns_before") + F.col("pos")).alias("n_turns"), *prefix_hashes
            )
            .where("n_turns > 0")
            .distinct()
        )
        deduped_df = (
            hashed_df.groupBy("conv_id")
            .agg(
                F.sum("size").alias("n_turns"),
                *[agg.alias(half) for half, agg in hash_aggs.items()],
            )
            .groupBy(prefixes_df.columns)
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
            .join(prefixes_df, prefixes_df.columns, "left_anti")
            .drop(*HASH_HALVES)
        )
        part_index = (
            F.row_number()
            .over(Window.partitionBy("conv_id").orderBy("place"))
            .cast("long")
            - 1
        )
        return stage(
            parts_df.select(PART)
            .join(deduped_df, "conv_id")
            .withColumn("part", part_index)
        )


def _with_preceding_totals(
    parts_df: DataFrame, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates over the preceding parts, defaulting to zero. Unsplit first bands skip the join and its shuffle."""
    window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = parts_df.select(
        *PART,
        *[F.zeroifnull(agg.over(window)).alias(name) for name, agg in aggs.items()],
    )
    is_first_part = (F.col("place.band") == 0) & F.isnull("place.slot")
    first_parts_df = parts_df.where(is_first_part).withColumns(
        dict.fromkeys(aggs, F.lit(0))
    )
    return first_parts_df.unionByName(
        parts_df.where(~is_first_part).join(totals_df, PART)
    )


def _rolling_hashes(half: str) -> Column:
    """Return the cumulative XOR of a part's positional turn hashes, starting with zero for the empty prefix."""
    turn_hashes = F.transform(
        "digests",
        lambda digest, index: F.xxhash64(F.col("turns_before") + index, digest[half]),
    )
    initial = F.array(F.lit(0)).cast("array<long>")
    return F.aggregate(
        turn_hashes,
        initial,
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1).bitwiseXOR(x)),
    )


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(message: Column) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.defused(message["role"]),
            F.lit(template.after_role),
        )
        body = F.concat(template.defused(message["text"]), F.lit(template.closing))
        is_trained = message["role"].isin(list(template.trained_roles))
        return F.struct(
            header.alias("head"), body.alias("body"), is_trained.alias("is_trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.after_turn)).alias("position"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<position: long, spans: array<struct<start: long, end: long>>>"
    )
    turn_texts = F.transform(
        "spelled",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.after_turn)),
    )
    return parts_df.withColumn("spelled", F.transform("messages", format_turn)).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        F.array_join(turn_texts, "").alias("text"),
        F.aggregate(
            "spelled", initial, accumulate_spans, lambda acc: acc["spans"]
        ).alias("trained_spans"),
    )
