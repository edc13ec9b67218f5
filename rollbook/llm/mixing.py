"""Weighted source mixing into shuffled, fixed-length blocks, using only DataFrame operations.

Each source's documents are concatenated and packed into blocks, with one token per word. Every
output shard samples a source for each of its slots, giving it multinomial source counts. A source's
n-th slot gets the n-th block of a pseudorandom permutation that changes every epoch, and blocks are
joined on that index. Only indexes are shuffled until the text is requested.
"""

from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    WORD_PATTERN,
    packed_field_name,
    pack_rows_with_key,
    store,
    unpack_rows,
)
from rollbook.operators.joins import join_groups
from rollbook.operators.running import totals_before

_SHUFFLE_ROUNDS = 24
_SOURCE_BUCKETS = 1024
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture, readable as usage statistics, token blocks or documents.

    ``pieces`` has one row per document span in a block: the block's ``shard``, ``slot``, ``source``
    and ``epoch``, the span's ``position`` in the block, and the document's ``key``, ``first_word``
    and ``n_words``. ``targets`` has one row per ``source`` with its ``source_size`` and ``target``.
    """

    pieces: DataFrame
    targets: DataFrame
    _sizes: DataFrame
    _rows: DataFrame
    _docs: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source size and target."""
        sampled_counts = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        return (
            join_groups(
                self._sizes.join(sampled_counts, "key", "left"),
                self.targets,
                ["source"],
            )
            .withColumn("taken", F.zeroifnull("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``shard``, ``slot`` (its sort key), ``source`` and ``tokens``."""
        block_keys = ["shard", "slot", "source"]
        pieces_by_doc = self.pieces.groupBy("key").agg(
            F.collect_list(
                F.struct(*block_keys, "position", "first_word", "n_words")
            ).alias("pieces")
        )
        tokens = F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias(
            "tokens"
        )
        return (
            self._rows.join(pieces_by_doc, "key")
            .select(
                "pieces",
                F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
            )
            .select("words", F.inline("pieces"))
            .select(*block_keys, F.struct("position", tokens).alias("piece"))
            .groupBy(*block_keys)
            .agg(
                F.flatten(F.sort_array(F.collect_list("piece"))["tokens"]).alias(
                    "tokens"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch.

        If only some of a document's blocks were sampled, ``text`` contains just those words.
        """
        doc_samples = self.pieces.groupBy("key", "epoch").agg(
            (F.sum("n_words") == F.max("size")).alias("whole"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "pieces"
            ),
        )

        def extract_sampled_text(words: Column) -> Column:
            spans = F.transform(
                "pieces", lambda p: F.slice(words, p.first_word + 1, p.n_words)
            )
            return F.btrim(F.array_join(F.flatten(spans), ""), F.lit(_WHITESPACE))

        # Wrap in a single-element array so the text is split once rather than once per piece.
        wrapped_words = F.array(
            F.split(F.btrim("text", F.lit(_WHITESPACE)), _WORD_START_PATTERN)
        )
        text = F.when(F.col("whole"), F.col("text")).otherwise(
            F.transform(wrapped_words, extract_sampled_text)[0]
        )
        text_field = packed_field_name(self._docs, "text")
        return unpack_rows(
            self._rows.select(
                "key",
                "text",
                F.col("row").withField(text_field, F.lit("")).alias("row"),
            )
            .join(doc_samples, "key")
            .select(F.col("row").withField(text_field, text).alias("row")),
            self._docs,
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` of the total word count, allocated across sources by weight.

    ``weights`` has ``source`` and ``weight`` columns. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources by weight. Every source
    meets its word target exactly and is exhausted before any of its words repeat. Only the last
    block of each epoch can be partial. The result is deterministic for a given seed, regardless of
    input partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    source listed twice uses the larger weight. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows with null or duplicate ids are separate
    documents. Empty input returns an empty mixture, and other columns are passed through.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs) < 0:
        raise ValueError(
            "Blocks and shards cannot be empty, nor shares and epochs negative."
        )
    rows = pack_rows_with_key(docs, "source")
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = store(rows.select("key", "doc_id", "source", word_count))
    sources = _with_quotas(
        _compute_word_targets(doc_sizes, weights, share, max_epochs), block_words
    )

    blocks = _choose_blocks(
        _sample_slots(sources, shard_blocks, seed), sources, block_words, seed
    )
    packed = _pack_blocks(doc_sizes, sources, block_words, seed)
    clipped_length = F.least("n_words", F.col("length") - F.col("position")).cast("int")
    pieces = (
        join_groups(packed, blocks, ["source", "block"])
        .withColumn("n_words", clipped_length)
        .filter("n_words > 0")
        .drop("length")
    )
    targets = sources.select("source", "source_size", "target")
    return Mixture(store(pieces), targets, doc_sizes, rows, docs)


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway: each round pairs up all indexes and
    swaps each pair based on a hash bit. It works for any count and needs no lookup table or sort.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_number), count) - value, count)
        swap_hash = F.xxhash64(seed, round_number, F.greatest(value, partner))
        return F.when(swap_hash < 0, partner).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's word ``target`` by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    max_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = store(
        join_groups(source_totals, max_weights.filter("weight > 0"), ["source"], "left")
    )
    word_cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(word_cap, F.zeroifnull("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, block count (``draws``) and ``first_ticket`` offset."""
    blocks_per_epoch = f"((source_size + {block_words - 1}) div {block_words})"
    partial_epoch_blocks = (
        f"(quota % source_size + {block_words - 1}) div {block_words}"
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).selectExpr(
        "*",
        f"{blocks_per_epoch} AS per_epoch",
        f"IF(quota = 0, 0, quota div source_size * {blocks_per_epoch} + {partial_epoch_blocks}) AS draws",
    )
    return store(_with_prefix_sums(quotas, first_ticket="draws"))


def _with_prefix_sums(sources: DataFrame, **sums: str) -> DataFrame:
    """Add exclusive prefix sums over the sources, in an arbitrary but deterministic order."""
    return totals_before(
        sources, [], "source", F.pmod(F.xxhash64("source"), _SOURCE_BUCKETS), sums
    )


def _sample_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign each output ``slot`` a ``shard``, a ``source`` and a per-source ``draw`` index."""
    num_slots, num_sources = sources.agg(
        F.zeroifnull(F.sum("draws")), F.count("*")
    ).first()
    # Each source covers a range of ticket values. Binning turns the range join into an equi-join.
    bin_size = max(1, ceil(num_slots / max(num_sources, _SOURCE_BUCKETS)))
    bins = F.expr(
        f"sequence(first_ticket div {bin_size}, (first_ticket + draws - 1) div {bin_size})"
    )
    source_bins = sources.filter("draws > 0").withColumn("cell", F.explode(bins))
    sampled_slots = (
        sources.sparkSession.range(num_slots)
        .selectExpr(
            "id AS slot",
            f"id div {shard_blocks} AS shard",
            f"pmod(xxhash64({seed}L, id), {max(num_slots, 1)}) AS ticket",
            "1 AS one",
        )
        .withColumn("cell", F.expr(f"ticket div {bin_size}"))
        .join(source_bins, "cell")
        .filter("ticket - first_ticket BETWEEN 0 AND draws - 1")
        .select("slot", "shard", "source", "draws", "one")
    )
    # Number the n slots in sqrt(n) buckets to limit each window partition to about sqrt(n) rows.
    bucket = F.expr(f"slot div {isqrt(num_slots) + 1}")
    numbered_slots = store(
        totals_before(sampled_slots, ["source"], "slot", bucket, {"draw": "one"})
    )
    return _rebalance_slots(numbered_slots, sources, bucket)


def _rebalance_slots(slots: DataFrame, sources: DataFrame, bucket: Column) -> DataFrame:
    """Reassign the few slots sampled beyond a source's quota to sources that are under quota."""
    surplus = totals_before(
        slots.filter("draw >= draws"), [], "slot", bucket, {"vacancy": "one"}
    )
    slot_counts = slots.groupBy("source").agg(F.count("*").alias("got"))
    deficits = (
        join_groups(sources.select("source", "draws"), slot_counts, ["source"], "left")
        .withColumn("lacking", F.col("draws") - F.zeroifnull("got"))
        .filter("lacking > 0")
    )
    missing_draws = (
        _with_prefix_sums(deficits, first_vacancy="lacking")
        .withColumn("claim", F.expr("explode(sequence(0L, lacking - 1))"))
        .selectExpr(
            "source",
            "draws - lacking + claim AS draw",
            "first_vacancy + claim AS vacancy",
        )
    )
    reassigned = (
        surplus.select("slot", "shard", "vacancy")
        .join(missing_draws, "vacancy")
        .drop("vacancy")
    )
    return slots.filter("draw < draws").select(*reassigned.columns).union(reassigned)


def _choose_blocks(
    slots: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` and a ``length`` capped by the source's remaining quota.

    Only full blocks are permuted. A partial block comes last in each epoch, so the number of words
    sampled before any block can be computed from its draw index alone.
    """
    index_in_epoch = F.col("draw") % F.col("per_epoch")
    num_full_blocks = F.expr(f"source_size div {block_words}")
    epoch_seed = F.xxhash64(F.lit(seed), "source", "epoch")
    word_offset = F.col("epoch") * F.col("source_size") + index_in_epoch * block_words
    return (
        join_groups(slots, sources, ["source"])
        .withColumn("epoch", F.expr("draw div per_epoch"))
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            F.when(
                index_in_epoch < num_full_blocks,
                permute_index(index_in_epoch, num_full_blocks, epoch_seed),
            )
            .otherwise(index_in_epoch)
            .alias("block"),
            F.least(F.lit(block_words), F.col("quota") - word_offset).alias("length"),
        )
    )


def _pack_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries, returning one piece per document and ``block``.

    A source's n documents are hashed into about sqrt(n) consecutive buckets, which limits each
    window partition to about sqrt(n) rows even when source sizes are heavily skewed.
    """
    non_empty_docs = join_groups(
        doc_sizes.filter("size > 0"), sources.select("source", "documents"), ["source"]
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.ceil(F.sqrt("documents")))
    block_range = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    return (
        totals_before(non_empty_docs, ["source"], "key", bucket, {"start": "size"})
        .withColumn("block", F.explode(F.expr(block_range)))
        .withColumn("lead", F.col("start") - F.col("block") * block_words)
        .selectExpr(
            "source",
            "block",
            "key",
            "size",
            "int(greatest(lead, 0)) AS position",
            "int(greatest(-lead, 0)) AS first_word",
            f"least(lead + size, {block_words}) - greatest(lead, 0) AS n_words",
        )
    )
