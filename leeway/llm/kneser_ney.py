"""A sharded, word-level trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The vocabulary and the trigram and bigram counts are tables that grow with the training corpus; none is pruned,
collected or broadcast. Let b be a context's backoff weight (the fraction of its mass freed by discounting), and r the
ratio of an n-gram's discounted count to that freed mass. The model is

    P(w | u v) = b(u v) * (r(u v w) + b(v) * (r(v w) + P(w)))
               = b(v) * P(w) * b(u v) * (1 + r(v w) / P(w) + r(u v w) / (b(v) * P(w))).

The first two factors are unigram terms, applied during the vocabulary lookup. The parenthesized term depends only on
n-grams ending in (v w) and is 1 if there are none, and b(u v) can be attributed to the previous word, whose n-gram
ends in (u v). Scoring therefore shuffles each token once, keyed by its last two words, and joins it to the counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, exp, inline, lit, pmod, xxhash64

from leeway.llm.parcels import (
    PAYLOAD_SCHEMA,
    decode_payloads,
    make_records,
    encode_payloads,
)
from leeway.llm.rows import select_columns, staged, estimate_text_bytes
from leeway.llm.words import (
    WordOffsets,
    iter_slices,
    concat_ranges,
    run_starts,
    splitmix64,
)
from leeway.session import core_count

SHARD_WORDS = 500_000
LANE_WORDS = 8_000_000

# The lowest word ids are reserved for: rare words, the text boundary, the wildcard first position of a bigram, a
# marker for a bigram used as a context, and a marker for the probability a bigram would have if it were unseen.
_RARE, _EDGE, _ANY, _AS_CONTEXT, _AS_UNSEEN, _RESERVED = range(6)

_MAX_SHARDS = 1 << 20
_BLOCK_BYTES = 8 << 20
_REQUEST_BATCH_BYTES = 2 << 20
# Log-probabilities are summed as fixed-point multiples of this unit, so results do not depend on summation order.
_LOG_UNIT = 2.0**-24

_WORD_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("value", "<i8")])
_VOCAB_ENTRY_DTYPE = np.dtype(
    [("hash", "<u8"), ("id", "<i8"), ("probability", "<f4"), ("backoff", "<f4")]
)
_VOCAB_LOOKUP_DTYPE = np.dtype([("hash", "<u8"), ("block", "<i8")])
_TOKEN_DTYPE = np.dtype([("row", "<u4"), ("id", "<i8")])
_TRIGRAM_ID_FIELDS = [("u", "<i8"), ("v", "<i8"), ("w", "<i8")]
_NGRAM_COUNT_DTYPE = np.dtype([*_TRIGRAM_ID_FIELDS, ("value", "<i8")])
_BIGRAM_DTYPE = np.dtype(
    [*_TRIGRAM_ID_FIELDS[1:], ("ratio", "<f4"), ("backoff", "<f4")]
)
_WEIGHT_DTYPE = np.dtype([*_TRIGRAM_ID_FIELDS, ("value", "<f4")])
_REQUEST_DTYPE = np.dtype([("doc_id", "<i8"), *_TRIGRAM_ID_FIELDS])
_DOC_SUM_DTYPE = np.dtype([("doc_id", "<i8"), ("value", "<i8")])


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary entries, stored as one payload per shard, and the number of distinct words mapped to the rare id.

    A word's shard can be derived from either its hash or its id. Frequent words get small ids, which take far less
    space in payloads than hashes would. ``reserved`` holds the entries for the rare class and the text boundary.
    """

    shards: DataFrame
    shard_count: int
    reserved: np.ndarray
    size: int
    rare_types: int


@dataclass(frozen=True)
class CountTable:
    """N-gram counts, one payload per shard. ``spectrum`` holds the counts of counts for 0, 1, 2, 3, 4 and 5+."""

    shards: DataFrame
    spectrum: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        return discounts(self.spectrum[1:5])


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    trigrams: CountTable
    bigrams: CountTable


def fit_language_model(
    corpus: DataFrame, min_count: int = 2, shard_words: int = SHARD_WORDS
) -> LanguageModel:
    """Fit the model on every ``text`` in the corpus. Case and punctuation are preserved; each text is one sequence.

    Words seen fewer than ``min_count`` times form a single rare class, and each word in it, seen or unseen, gets an
    equal share of the class probability. All other words get their own id, with no cap on vocabulary size. Null texts
    and texts without words are ignored; a model fitted on no words gives every text the same perplexity.
    """
    # Deduplicate texts to avoid skew, since all copies of a text would hash to the same block.
    texts = select_columns(corpus, "text").selectExpr("string(text) AS text")
    distinct_texts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    vocabulary = _fit_vocabulary(texts, min_count, shard_words)
    shard_count = vocabulary.shard_count

    def count_trigrams(
        batch: pa.RecordBatch, lengths: np.ndarray, entries: np.ndarray
    ) -> pa.Table:
        rows, u, v, w = _trigrams(lengths, entries["id"])
        counts = make_records(
            _NGRAM_COUNT_DTYPE, u=u, v=v, w=w, value=batch["copies"].to_numpy()[rows]
        )
        return _partition_counts(
            counts.compress((v != _EDGE) | (w != _EDGE)), shard_count
        )

    # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    def count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_shards(batches):
            yield from _partition_counts(
                make_records(
                    _NGRAM_COUNT_DTYPE, w=counts["w"], v=counts["v"], u=_ANY, value=1
                ),
                shard_count,
            ).to_batches()

    def count_unigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_shards(batches):
            ids, frequencies = np.unique(counts["w"], return_counts=True)
            yield from encode_payloads(
                make_records(
                    _NGRAM_COUNT_DTYPE, w=ids, v=_ANY, u=_ANY, value=frequencies
                ),
                _vocabulary_shard(ids, shard_count),
            ).to_batches()

    trigrams = _build_count_table(
        _map_with_vocabulary(
            distinct_texts,
            estimate_text_bytes(texts),
            vocabulary,
            count_trigrams,
            PAYLOAD_SCHEMA,
        ),
        shard_count,
    )
    bigrams = _build_count_table(
        trigrams.shards.mapInArrow(count_bigrams, PAYLOAD_SCHEMA), shard_count
    )
    unigrams = _finalize_count_table(
        bigrams.shards.mapInArrow(count_unigrams, PAYLOAD_SCHEMA)
    )
    return LanguageModel(
        _fit_unigram_weights(vocabulary, unigrams, bigrams), trigrams, bigrams
    )


def log_probabilities(
    docs: DataFrame, model: LanguageModel, passes: int = 3, lane_words: int = LANE_WORDS
) -> DataFrame:
    """Return partial sums (``doc_id``, ``n_tokens``, ``log_units``) over each text's words and end-of-text token.

    The vocabulary lookup and the shard join each run in ``passes`` passes, trading extra scans for less shuffle space.
    A skewed shard with more than ``lane_words`` lookups, such as one holding a very common phrase, is replicated
    across several lanes (sub-partitions that split its lookups).
    """
    texts = (
        select_columns(docs, "doc_id", "text")
        .selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        .dropna()
    )
    pass_key = pmod(F.hash("doc_id", "text"), lit(passes))
    bytes_per_pass = estimate_text_bytes(texts) // passes
    encoded_parts = [
        staged(
            _encode_texts(
                texts.where(pass_key == pass_id), bytes_per_pass, model.vocabulary
            )
        )
        for pass_id in range(passes)
    ]
    encoded = reduce(DataFrame.union, encoded_parts)
    lane_counts = -(-_shard_loads(encoded, model.vocabulary.shard_count) // lane_words)
    lane_counts_by_pass = [
        lane_counts * (np.arange(len(lane_counts)) % passes == pass_id)
        for pass_id in range(passes)
    ]
    unigram_sums = encoded.select(inline(arrays_zip("doc_id", "n_tokens", "log_units")))
    return reduce(
        DataFrame.union,
        [
            staged(_join_counts(encoded, model, lane_counts))
            for lane_counts in lane_counts_by_pass
        ],
        unigram_sums,
    )


def perplexities(partial_sums: DataFrame) -> DataFrame:
    """Aggregate the output of ``log_probabilities`` into (``doc_id``, ``n_tokens``, ``perplexity``)."""
    perplexity = exp(-_LOG_UNIT * (F.sum("log_units") / F.sum("n_tokens")))
    return partial_sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
    )


def discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    n1, n2, n3, n4 = counts_of_counts
    if n1 and n2 and n3:
        scale = n1 / (n1 + 2 * n2)
        estimates = (
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        )
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, 0.5, 1, 1.5])


def _fit_vocabulary(texts: DataFrame, min_count: int, shard_words: int) -> Vocabulary:
    """Assign word ids. Probabilities and backoff weights are 1 until ``_fit_unigram_weights`` sets them."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            yield pa.record_batch({"words": [len(WordOffsets(batch["text"]))]})

    total_words = (
        texts.mapInArrow(count_tokens, "words long").agg(F.sum("words")).first()[0] or 0
    )
    shard_count = min(
        max(math.ceil(total_words / shard_words), core_count(texts.sparkSession)),
        _MAX_SHARDS,
    )

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            hashes, frequencies = np.unique(
                WordOffsets(batch["text"]).hashes(), return_counts=True
            )
            yield from encode_payloads(
                make_records(_WORD_COUNT_DTYPE, hash=hashes, value=frequencies),
                _hash_shard(shard_count, hashes),
            ).to_batches()

    def assign_ids(parcels: pa.Table) -> pa.Table:
        word_counts = _sum_by_key(decode_payloads(parcels, _WORD_COUNT_DTYPE))
        shard = parcels["target"][0].as_py()
        frequent = word_counts[word_counts["value"] >= min_count]
        hashes = frequent["hash"][np.argsort(-frequent["value"], kind="stable")]
        ids = _RESERVED + shard + shard_count * np.arange(len(frequent))
        encoded = encode_payloads(
            make_records(
                _VOCAB_ENTRY_DTYPE, hash=hashes, id=ids, probability=1, backoff=1
            ),
            _vocabulary_shard(ids, shard_count),
        )
        payload = encoded["parcel"] if len(frequent) else pa.nulls(1, pa.binary())
        return pa.table(
            {
                "target": [shard],
                "parcel": payload,
                "known": [len(frequent)],
                "rare": [len(word_counts) - len(frequent)],
            }
        )

    partial_counts = texts.mapInArrow(count_words, PAYLOAD_SCHEMA)
    table = staged(
        partial_counts.groupBy("target").applyInArrow(
            assign_ids, f"{PAYLOAD_SCHEMA}, known long, rare long"
        )
    )
    size, rare_types = table.agg(F.sum("known"), F.sum("rare")).first()
    reserved = make_records(
        _VOCAB_ENTRY_DTYPE, id=[_RARE, _EDGE], hash=0, probability=1, backoff=1
    )
    return Vocabulary(
        table.select("target", "parcel").dropna(),
        shard_count,
        reserved,
        size or 0,
        rare_types or 1,
    )


def _map_with_vocabulary(
    texts: DataFrame,
    total_bytes: int,
    vocabulary: Vocabulary,
    map_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each slice of rows, passing its texts' word counts and each word's vocabulary entry.

    Texts are hash-partitioned into blocks by content, and each block looks up each distinct word once.
    """
    shard_count = vocabulary.shard_count
    rare_entry = vocabulary.reserved[[_RARE]]

    def build_requests(block: pa.Table) -> pa.Table:
        batch_hashes = [
            pd.unique(WordOffsets(batch["text"]).hashes())
            for batch in iter_slices(block.to_batches())
        ]
        hashes = np.sort(pd.unique(np.concatenate(batch_hashes)))
        return encode_payloads(
            make_records(
                _VOCAB_LOOKUP_DTYPE, hash=hashes, block=block["block"][0].as_py()
            ),
            _hash_shard(shard_count, hashes),
        )

    def look_up_entries(entries: pa.Table, requests: pa.Table) -> pa.Table:
        entries = decode_payloads(entries, _VOCAB_ENTRY_DTYPE)
        lookups = decode_payloads(requests, _VOCAB_LOOKUP_DTYPE)
        entries = entries[entries["id"] >= _RESERVED]
        indices = pd.Index(entries["hash"]).get_indexer(lookups["hash"])
        return encode_payloads(
            entries.take(indices[indices >= 0]), lookups["block"][indices >= 0]
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        matched = decode_payloads(responses, _VOCAB_ENTRY_DTYPE)
        index = pd.Index(matched["hash"])
        entries = np.concatenate([matched, rare_entry])
        results = []
        for batch in iter_slices(block.to_batches()):
            words = WordOffsets(batch["text"])
            results.append(
                map_fn(
                    batch, words.counts, entries.take(index.get_indexer(words.hashes()))
                )
            )
        return pa.concat_tables(results)

    block_count = max(
        math.ceil(total_bytes / _BLOCK_BYTES), core_count(texts.sparkSession)
    )
    blocks = texts.withColumn(
        "block", pmod(xxhash64(*texts.columns, lit("block")), lit(block_count))
    )
    requests = blocks.groupBy("block").applyInArrow(build_requests, PAYLOAD_SCHEMA)
    responses = (
        vocabulary.shards.groupBy("target")
        .cogroup(requests.groupBy("target"))
        .applyInArrow(look_up_entries, PAYLOAD_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("target"))
        .applyInArrow(map_block, schema)
    )


def _trigrams(
    lengths: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, u, v, w) arrays with one trigram per word and end-of-text token, skipping texts without words.

    Each text starts with an extra trigram of boundary tokens, which predicts nothing but supplies the first context.
    """
    rows = np.flatnonzero(lengths)
    counts = lengths[rows]
    starts = np.cumsum(counts + 4) - (counts + 4)
    padded_ids = np.full(len(ids) + 4 * len(rows), _EDGE, np.int64)
    padded_ids[concat_ranges(starts + 3, counts)] = ids
    offsets = concat_ranges(starts, counts + 2)
    return (
        np.repeat(rows, counts + 2),
        padded_ids[offsets],
        padded_ids[1:][offsets],
        padded_ids[2:][offsets],
    )


def _partition_counts(counts: np.ndarray, shard_count: int) -> pa.Table:
    counts = _sum_by_key(counts)
    return encode_payloads(
        counts, _hash_shard(shard_count, counts["u"], counts["v"], counts["w"])
    )


def _build_count_table(partial_counts: DataFrame, shard_count: int) -> CountTable:
    """Sum counts by full n-gram before repartitioning by context, so a context receives each next word only once."""

    def merge_counts(parcels: pa.Table) -> pa.Table:
        counts = _sum_by_key(decode_payloads(parcels, _NGRAM_COUNT_DTYPE))
        return encode_payloads(
            counts, _hash_shard(shard_count, counts["u"], counts["v"])
        )

    return _finalize_count_table(
        partial_counts.groupBy("target").applyInArrow(merge_counts, PAYLOAD_SCHEMA)
    )


def _finalize_count_table(partial_counts: DataFrame) -> CountTable:
    def finalize_shard(parcels: pa.Table) -> pa.Table:
        counts = _sum_by_key(decode_payloads(parcels, _NGRAM_COUNT_DTYPE))
        shard = encode_payloads(
            counts, np.full(len(counts), parcels["target"][0].as_py())
        )
        return shard.append_column(
            "spectrum",
            pa.array([np.bincount(np.minimum(counts["value"], 5), minlength=6)]),
        )

    table = staged(
        partial_counts.groupBy("target").applyInArrow(
            finalize_shard, f"{PAYLOAD_SCHEMA}, spectrum array<long>"
        )
    )
    counts_of_counts = table.agg(
        *[F.sum(col("spectrum")[count]) for count in range(6)]
    ).first()
    return CountTable(
        table.drop("spectrum"), tuple(n_types or 0 for n_types in counts_of_counts)
    )


def _fit_unigram_weights(
    vocabulary: Vocabulary, unigrams: CountTable, bigrams: CountTable
) -> Vocabulary:
    """Compute P and b per word. P is interpolated with a uniform prior over words, the rare class and end-of-text."""
    shard_count = vocabulary.shard_count
    unigram_discounts = unigrams.discounts
    bigram_discounts = bigrams.discounts
    total = sum(bigrams.spectrum)
    discount_mass = math.fsum(
        unigram_discounts[min(count, 3)] * n_types
        for count, n_types in enumerate(unigrams.spectrum)
    )
    uniform_term = (discount_mass / total if total else 1) / (vocabulary.size + 2)

    def compute_backoffs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_shards(batches):
            _, contexts, backoffs = _apply_discounts(counts, bigram_discounts)
            entries = make_records(
                _WEIGHT_DTYPE, w=contexts["v"], v=_ANY, u=_AS_CONTEXT, value=backoffs
            )
            yield from encode_payloads(
                entries, _vocabulary_shard(entries["w"], shard_count)
            ).to_batches()

    def compute_weights(parcels: pa.Table) -> pa.Table:
        part_dtypes = enumerate([_VOCAB_ENTRY_DTYPE, _NGRAM_COUNT_DTYPE, _WEIGHT_DTYPE])
        known_words, counts, backoffs = (
            decode_payloads(parcels.filter(pc.field("part") == part), dtype)
            for part, dtype in part_dtypes
        )
        probabilities = (
            uniform_term
            + (counts["value"] - unigram_discounts[np.minimum(counts["value"], 3)])
            / total
        )
        entries = make_records(
            _VOCAB_ENTRY_DTYPE,
            id=counts["w"],
            hash=0,
            probability=probabilities,
            backoff=1,
        )
        entries["hash"][np.searchsorted(entries["id"], known_words["id"])] = (
            known_words["hash"]
        )
        entries["backoff"][np.searchsorted(entries["id"], backoffs["w"])] = backoffs[
            "value"
        ]
        return encode_payloads(entries, _vocabulary_shard(entries["id"], shard_count))

    def filter_reserved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _iter_shards(batches, _VOCAB_ENTRY_DTYPE):
            entries = entries[entries["id"] < _RESERVED]
            yield from encode_payloads(entries, entries["id"]).to_batches()

    parts = (
        vocabulary.shards,
        unigrams.shards,
        bigrams.shards.mapInArrow(compute_backoffs, PAYLOAD_SCHEMA),
    )
    payloads = reduce(
        DataFrame.union,
        [table.withColumn("part", lit(part)) for part, table in enumerate(parts)],
    )
    table = staged(
        payloads.groupBy("target").applyInArrow(compute_weights, PAYLOAD_SCHEMA)
    )
    reserved = make_records(
        _VOCAB_ENTRY_DTYPE,
        id=[_RARE, _EDGE],
        hash=0,
        probability=uniform_term,
        backoff=1,
    )
    fitted_reserved = decode_payloads(
        table.mapInArrow(filter_reserved, PAYLOAD_SCHEMA).toArrow(), _VOCAB_ENTRY_DTYPE
    )
    reserved[fitted_reserved["id"]] = fitted_reserved
    return replace(vocabulary, shards=table, reserved=reserved)


def _apply_discounts(
    counts: np.ndarray, discount_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return r for each n-gram, and the first n-gram and b for each context. ``counts`` must be sorted."""
    levels = np.minimum(counts["value"], 3)
    starts = run_starts(counts["u"], counts["v"])
    # Accumulate integers so that the result does not depend on id order.
    discount_mass = sum(
        discount_values[level]
        * np.add.reduceat(levels == level, starts, dtype=np.int64)
        for level in (1, 2, 3)
    )
    ratios = (counts["value"] - discount_values[levels]) / np.repeat(
        discount_mass, np.diff(starts, append=len(counts))
    )
    return (
        ratios,
        counts.take(starts),
        discount_mass / np.add.reduceat(counts["value"], starts),
    )


def _encode_texts(
    texts: DataFrame, total_bytes: int, vocabulary: Vocabulary
) -> DataFrame:
    """Encode each slice of texts as one row, with a payload of word ids and each text's sum of unigram log factors."""
    boundary_entry = vocabulary.reserved[[_EDGE]]
    rare_types = vocabulary.rare_types

    def score_unigrams(entries: np.ndarray) -> np.ndarray:
        class_shares = np.where(entries["id"] == _RARE, 1 / rare_types, 1.0)
        return _to_log_units(class_shares * entries["probability"] * entries["backoff"])

    def encode(
        batch: pa.RecordBatch, lengths: np.ndarray, entries: np.ndarray
    ) -> pa.Table:
        doc_ids = batch["doc_id"].to_numpy()[lengths > 0]
        lengths = lengths[lengths > 0]
        tokens = make_records(
            _TOKEN_DTYPE,
            row=np.repeat(np.arange(len(lengths)), lengths),
            id=entries["id"],
        )
        log_units = np.add.reduceat(
            score_unigrams(entries), np.cumsum(lengths) - lengths
        ) + score_unigrams(boundary_entry)
        row = encode_payloads(tokens, np.zeros(len(tokens), np.uint8)).select(
            ["parcel"]
        )
        for name, values in {
            "doc_id": doc_ids,
            "n_tokens": lengths + 1,
            "log_units": log_units,
        }.items():
            row = row.append_column(
                name, pa.array([values] * len(row), pa.list_(pa.int64()))
            )
        return row

    schema = (
        "parcel binary, doc_id array<long>, n_tokens array<long>, log_units array<long>"
    )
    return _map_with_vocabulary(texts, total_bytes, vocabulary, encode, schema)


def _iter_trigram_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``doc_id`` values and trigram arrays for each slice of encoded texts."""
    for batch in batches:
        for row in range(len(batch)):
            doc_ids = batch["doc_id"][row].values.to_numpy()
            tokens = decode_payloads(batch.slice(row, 1), _TOKEN_DTYPE)
            yield doc_ids, *_trigrams(np.bincount(tokens["row"]), tokens["id"])


def _shard_loads(encoded: DataFrame, shard_count: int) -> np.ndarray:
    def count_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(shard_count, np.int64)
        for *_, v, w in _iter_trigram_slices(batches):
            loads += np.bincount(_hash_shard(shard_count, v, w), minlength=shard_count)
        yield pa.record_batch(
            {"shard": np.flatnonzero(loads), "load": loads[loads > 0]}
        )

    request_counts = (
        encoded.mapInArrow(count_requests, "shard long, load long")
        .groupBy("shard")
        .sum("load")
        .toArrow()
    )
    return np.bincount(
        request_counts[0].to_numpy(), request_counts[1].to_numpy(), shard_count
    ).astype(np.int64)


def _join_counts(
    encoded: DataFrame, model: LanguageModel, lane_counts: np.ndarray
) -> DataFrame:
    """Sum the bigram and trigram log factors per document, for tokens whose shard has at least one lane."""
    lane_offsets = np.cumsum(lane_counts) - lane_counts
    total_lanes = max(int(lane_counts.sum()), 1)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, rows, u, v, w in _iter_trigram_slices(batches):
            shard = _hash_shard(len(lane_counts), v, w)
            active = np.flatnonzero(lane_counts[shard])
            requests = make_records(
                _REQUEST_DTYPE,
                doc_id=doc_ids[rows[active]],
                u=u[active],
                v=v[active],
                w=w[active],
            )
            # Salt by doc_id alone so that partitioning is deterministic across task retries.
            lane = (
                _hash_shard(1 << 31, doc_ids)[rows[active]] % lane_counts[shard[active]]
            )
            yield from encode_payloads(
                requests, lane_offsets[shard[active]] + lane
            ).to_batches()

    def score_requests(weights: pa.Table, requests: pa.Table) -> pa.Table:
        scorer = _Scorer(decode_payloads(weights, _WEIGHT_DTYPE))
        batch_size = max(
            1, len(requests) * _REQUEST_BATCH_BYTES // max(requests.nbytes, 1)
        )
        request_batches = (
            decode_payloads(requests.slice(start, batch_size), _REQUEST_DTYPE)
            for start in range(0, len(requests) + 1, batch_size)
        )
        sums = np.concatenate([scorer.sums(batch) for batch in request_batches])
        return encode_payloads(sums, _hash_shard(total_lanes, sums["doc_id"]))

    weights = _trigram_weights(model.trigrams, lane_counts).union(
        _bigram_weights(model.bigrams, model.vocabulary, lane_counts)
    )
    requests = encoded.mapInArrow(build_requests, PAYLOAD_SCHEMA)
    sums = (
        weights.groupBy("target")
        .cogroup(requests.groupBy("target"))
        .applyInArrow(score_requests, PAYLOAD_SCHEMA)
    )
    return sums.groupBy("target").applyInArrow(
        _sum_by_document, "doc_id long, n_tokens long, log_units long"
    )


def _trigram_weights(trigrams: CountTable, lane_counts: np.ndarray) -> DataFrame:
    """Compute r for each trigram and b for each context."""
    discount_values = trigrams.discounts

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_shards(batches):
            ratios, contexts, backoffs = _apply_discounts(counts, discount_values)
            yield from _replicate_to_lanes(
                lane_counts, counts["u"], counts["v"], counts["w"], ratios
            ).to_batches()
            yield from _replicate_to_lanes(
                lane_counts, _AS_CONTEXT, contexts["u"], contexts["v"], backoffs
            ).to_batches()

    return trigrams.shards.mapInArrow(compute_weights, PAYLOAD_SCHEMA)


def _bigram_weights(
    bigrams: CountTable, vocabulary: Vocabulary, lane_counts: np.ndarray
) -> DataFrame:
    """Compute 1 + r(v w) / P(w) and b(v) * P(w) for each bigram, joining to the vocabulary on w to get P."""
    discount_values = bigrams.discounts
    shard_count = vocabulary.shard_count

    def discount_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _iter_shards(batches):
            ratios, contexts, backoffs = _apply_discounts(counts, discount_values)
            active = np.flatnonzero(
                lane_counts[_hash_shard(shard_count, counts["v"], counts["w"])]
            )
            v, w = counts["v"][active], counts["w"][active]
            records = make_records(
                _BIGRAM_DTYPE,
                v=v,
                w=w,
                ratio=ratios[active],
                backoff=backoffs[np.searchsorted(contexts["v"], v)],
            )
            yield from encode_payloads(
                records, _vocabulary_shard(w, shard_count)
            ).to_batches()

    def compute_weights(entries: pa.Table, records: pa.Table) -> pa.Table:
        entries, records = decode_payloads(
            entries, _VOCAB_ENTRY_DTYPE
        ), decode_payloads(records, _BIGRAM_DTYPE)
        probabilities = entries["probability"][
            np.searchsorted(entries["id"], records["w"])
        ].astype(np.float64)
        values = {
            _ANY: 1 + records["ratio"] / probabilities,
            _AS_UNSEEN: records["backoff"] * probabilities,
        }
        return pa.concat_tables(
            _replicate_to_lanes(
                lane_counts, marker, records["v"], records["w"], values[marker]
            )
            for marker in values
        )

    discounted = bigrams.shards.mapInArrow(discount_bigrams, PAYLOAD_SCHEMA)
    return (
        vocabulary.shards.groupBy("target")
        .cogroup(discounted.groupBy("target"))
        .applyInArrow(compute_weights, PAYLOAD_SCHEMA)
    )


def _replicate_to_lanes(
    lane_counts: np.ndarray, u, v: np.ndarray, w: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Shard weights by their last two words and replicate each shard's payload to all of its lanes."""
    shard = _hash_shard(len(lane_counts), v, w)
    lane_offsets = np.cumsum(lane_counts) - lane_counts
    active = np.flatnonzero(lane_counts[shard])
    payloads = encode_payloads(
        make_records(_WEIGHT_DTYPE, w=w, v=v, u=u, value=values).take(active),
        shard[active],
    )
    shard = payloads["target"].to_numpy()
    replicas = payloads["parcel"].take(
        np.repeat(np.arange(len(shard)), lane_counts[shard])
    )
    return pa.table(
        {
            "target": concat_ranges(lane_offsets[shard], lane_counts[shard]),
            "parcel": replicas,
        }
    )


class _Scorer:
    """Scores trigrams against one lane's weights. Words and bigrams are re-indexed, so keys are exact for any id."""

    def __init__(self, weights: np.ndarray):
        codes, self._words = pd.Index(
            np.concatenate([weights[name] for name in "uvw"])
        ).factorize()
        u, v, w = np.split(codes, 3)
        bigram_codes, self._pairs = pd.Index(self._key(v, w)).factorize()
        self._triples = pd.Index(self._key(bigram_codes, u))
        # Trigrams missing from the index resolve to position -1, so append a default ratio of 0.
        self._ratios = np.append(weights["value"].astype(np.float64), 0)
        self._of_pair = {
            marker: np.ones(len(self._pairs))
            for marker in (_ANY, _AS_UNSEEN, _AS_CONTEXT)
        }
        for marker, values in self._of_pair.items():
            indices = np.flatnonzero(weights["u"] == marker)
            values[bigram_codes[indices]] = weights["value"][indices]

    def sums(self, requests: np.ndarray) -> np.ndarray:
        encode = self._words.get_indexer
        bigram_codes = self._pairs.get_indexer(
            self._key(encode(requests["v"]), encode(requests["w"]))
        )
        matched = np.flatnonzero(bigram_codes >= 0)
        bigram_codes, doc_ids = bigram_codes[matched], requests["doc_id"][matched]
        ratios = self._ratios[
            self._triples.get_indexer(
                self._key(bigram_codes, encode(requests["u"][matched]))
            )
        ]
        bigram_factor, unseen_probability, backoff = (
            values[bigram_codes] for values in self._of_pair.values()
        )
        log_units = _to_log_units(
            backoff * (bigram_factor + ratios / unseen_probability)
        )
        starts = run_starts(doc_ids)
        return make_records(
            _DOC_SUM_DTYPE,
            doc_id=doc_ids[starts],
            value=np.add.reduceat(log_units, starts),
        )

    def _key(self, first: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
        """Build a composite key. A code of -1 (a word missing from this lane) never collides with a valid key."""
        return first * (len(self._words) + 1) + word_codes


def _sum_by_document(parcels: pa.Table) -> pa.Table:
    sums = _sum_by_key(decode_payloads(parcels, _DOC_SUM_DTYPE))
    return pa.table(
        {
            "doc_id": sums["doc_id"],
            "n_tokens": np.zeros(len(sums), np.int64),
            "log_units": sums["value"],
        }
    )


def _to_log_units(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) / _LOG_UNIT).astype(np.int64)


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum ``value`` grouped by all preceding fields, and return the result sorted by those fields."""
    keys = reduce(_sort_key, [records[name] for name in records.dtype.names[:-1]])
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sums = records.take(order[starts])
    sums["value"] = np.add.reduceat(records["value"][order], starts)
    return sums


def _sort_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two columns into one sort key, falling back to dense ranks if the values would overflow 64 bits."""
    if (int(first.max(initial=0)) + 1) * (int(second.max(initial=0)) + 1) >= 1 << 63:
        first, second = (
            np.unique(values, return_inverse=True)[1] for values in (first, second)
        )
    return first * (second.max(initial=0) + 1) + second


def _iter_shards(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype = _NGRAM_COUNT_DTYPE
) -> Iterator[np.ndarray]:
    return (
        decode_payloads(batch.slice(row, 1), dtype)
        for batch in batches
        for row in range(len(batch))
    )


def _vocabulary_shard(ids: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the vocabulary shard for each word id."""
    return (ids - _RESERVED) % shard_count


def _hash_shard(shard_count: int, *columns: np.ndarray) -> np.ndarray:
    hashes = reduce(
        lambda acc, column: splitmix64(acc + column.astype(np.uint64)),
        columns,
        np.uint64(0),
    )
    return (hashes >> np.uint64(32)).view(np.int64) * shard_count >> 32
