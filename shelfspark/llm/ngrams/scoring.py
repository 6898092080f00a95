"""Distributed scoring of texts with an n-gram model of any size.

Lookup requests (``questions``) are shuffled to the model's shards. A task extracts the n-grams from
a block of documents and routes the distinct ones by shard. Each shard's task memory-maps its trie
and looks them up. The responses (``answers``) are regrouped by block and aggregated per document.

When the shard count exceeds a block's fan-out limit, requests pass through relay stages. A relay
batches the requests of many blocks, as a block does for its documents, and routes responses back.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.llm.arrays import (
    to_binary_array,
    from_binary_array,
    index_in,
    list_sums,
    concat_ranges,
)
from shelfspark.llm.ngrams import trie
from shelfspark.llm.ngrams.grams import Ngrams
from shelfspark.llm.ngrams.model import (
    BLOCK_BYTES,
    SHUFFLE_CLEANUP_CONF,
    NgramModel,
    total_text_bytes,
)
from shelfspark.llm.shard_files import read_arrays
from shelfspark.llm.tasks import map_chunks, map_groups
from shelfspark.sinks.workspace import materialize, session_settings

# Additive smoothing pseudocount, applied to every known token and to one unknown token.
UNIGRAM_PRIOR = 0.1
WAVES = 3

# One message per block also carries ``askers``: a serialized table of the block's requesters
# (documents or upstream messages), each with its n-grams' indices (``places``) into the responses.
_ENVELOPE_FIELDS = {"block": pa.int64(), "shard": pa.int32(), "askers": pa.binary()}
_REQUEST_SCHEMA = pa.schema(
    _ENVELOPE_FIELDS | dict.fromkeys(Ngrams._fields, pa.binary())
)
_RESPONSE_SCHEMA = pa.schema(
    _ENVELOPE_FIELDS | dict.fromkeys(trie.LookupResult._fields, pa.binary())
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame, model: NgramModel, waves: int = WAVES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``base_score`` and ``score`` are the log10 probabilities of the full text under the unigram and
    the full model, respectively. ``n_known`` counts the tokens seen in training. Null or empty text
    is scored as a single end token. Null ids and duplicate rows are scored normally, and other
    columns are ignored. Empty input produces no rows.

    Documents are hash-partitioned into ``waves`` that are scored sequentially to reduce peak shuffle
    disk usage. ``docs`` should be materialized so that a retried task reads its rows in the same
    order. If the order changes, the job fails rather than mismatching responses.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # A corpus much larger than the training set would overload the shards, so salt the requests.
    # Each shard is then opened once per salt value (``lane``).
    capacity_bytes = waves * model.router.shard_count * model.shard_bytes
    num_salts = max(math.ceil(total_text_bytes(texts) / capacity_bytes), 1)
    shards = spark.read.parquet(f"{model.folder}/shards").select(
        "shard", "file", "content"
    )
    salted_shards = shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    request_ddl, response_ddl = (
        from_arrow_schema(schema).toDDL()
        for schema in (_REQUEST_SCHEMA, _RESPONSE_SCHEMA)
    )

    def add_salt(questions: DataFrame, span: int) -> DataFrame:
        return questions.withColumn(
            "lane", F.pmod("block", num_salts * span).cast("int")
        )

    def lookup(questions: pa.Table, shard_file: pa.Table) -> pa.Table:
        return _lookup_in_shard(model, questions, shard_file)

    def score_wave(wave: int) -> DataFrame:
        wave_texts = texts.where(F.pmod(F.xxhash64("doc_id"), waves) == wave)
        requests = map_chunks(
            wave_texts, partial(_emit_requests, model), request_ddl, BLOCK_BYTES
        )
        for span, next_span in pairwise(model.router.spans):
            relay = partial(_relay_requests, model, next_span)
            requests = map_groups(
                add_salt(requests, span), ["shard", "lane"], relay, request_ddl
            )
        grouped_requests = add_salt(requests, 1).groupBy("shard", "lane")
        responses = grouped_requests.cogroup(
            salted_shards.groupBy("shard", "lane")
        ).applyInArrow(lookup, response_ddl)
        for _ in model.router.spans[1:]:
            responses = map_groups(responses, ["block"], _relay_responses, response_ddl)
        return materialize(
            map_groups(
                responses, ["block"], partial(_aggregate_scores, model), _SCORES_SCHEMA
            )
        )

    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        return reduce(DataFrame.unionByName, map(score_wave, range(waves)))


def _emit_requests(
    model: NgramModel, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, block in enumerate(blocks):
        seed = TaskContext.get().partitionId() << 32 | block_index
        ngrams, offsets = Ngrams.of(block["text"], model.order)
        requesters = pa.table(block.select(["doc_id"]))
        yield _build_requests(
            model, model.router.spans[0], requesters, ngrams, offsets, seed
        )


def _relay_requests(model: NgramModel, span: int, questions: pa.Table) -> pa.Table:
    questions = questions.sort_by("block")
    ngrams = Ngrams.from_columns(questions, model.order)
    requesters = questions.select(list(_ENVELOPE_FIELDS))
    _, offsets = from_binary_array(questions["first"], np.uint64)
    return pa.table(
        _build_requests(
            model, span, requesters, ngrams, offsets, requesters["block"][0].as_py()
        )
    )


def _build_requests(
    model: NgramModel,
    span: int,
    requesters: pa.Table,
    ngrams: Ngrams,
    offsets: np.ndarray,
    seed: int,
) -> pa.RecordBatch:
    """Build a new block's requests, one for each ``span`` of shards that its n-grams route to."""
    routed = model.router.route(ngrams, span)
    block_id = xxhash.xxh3_64_intdigest(ngrams.first, seed=seed) >> 1
    requesters = requesters.append_column(
        "places", to_binary_array(routed.places, offsets)
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, requesters.schema) as writer:
        writer.write_table(requesters)
    payloads = [None] * len(routed.shards)
    payloads[block_id % len(payloads)] = stream.getvalue().to_pybytes()
    ngram_columns = routed.grams.to_columns(routed.offsets).values()
    return pa.record_batch(
        [[block_id] * len(payloads), routed.shards, payloads, *ngram_columns],
        _REQUEST_SCHEMA,
    )


def _lookup_in_shard(
    model: NgramModel, questions: pa.Table, shard_file: pa.Table
) -> pa.Table:
    """Look up n-grams in the shard's trie, using global statistics for hot contexts."""
    ngrams = Ngrams.from_columns(questions, model.order)
    result = trie.lookup_ngrams(
        read_arrays(f"{model.folder}/tries", shard_file) if len(shard_file) else None,
        ngrams,
    )
    for level, keys in enumerate(ngrams.context_keys()):
        hot_indices = index_in(model.router.hot, keys)
        hot_rows = np.flatnonzero(hot_indices >= 0)
        result.backoffs[hot_rows, level] = model.hot_backoffs[hot_indices[hot_rows]]
        if level == 0:
            result.counts[hot_rows] = model.hot_counts[hot_indices[hot_rows]]
        else:
            result.probabilities[hot_rows, level - 1] = model.hot_probabilities[
                hot_indices[hot_rows]
            ]
    return _build_responses(
        questions, result, from_binary_array(questions["first"], np.uint64)[1]
    )


def _relay_responses(answers: pa.Table) -> pa.Table:
    return _build_responses(*_restore_request_order(answers))


def _build_responses(
    questions: pa.Table, result: trie.LookupResult, offsets: np.ndarray
) -> pa.Table:
    envelopes = questions.select(list(_ENVELOPE_FIELDS)).columns
    return pa.table(
        [*envelopes, *(to_binary_array(array, offsets) for array in result)],
        schema=_RESPONSE_SCHEMA,
    )


def _restore_request_order(
    answers: pa.Table,
) -> tuple[pa.Table, trie.LookupResult, np.ndarray]:
    """Return a block's requesters, their lookup results in request order, and per-requester offsets."""
    answers, payloads = answers.sort_by("shard"), answers["askers"].drop_null()
    counts, _ = from_binary_array(answers["counts"], np.int64)
    if len(payloads) == 1:
        requesters = pa.ipc.open_stream(payloads[0].as_py()).read_all()
        indices, offsets = from_binary_array(requesters["places"], np.uint32)
        if indices.max() + 1 == len(counts):
            codes = (
                from_binary_array(answers[name])[0]
                for name in trie.LookupResult._fields[1:]
            )
            arrays = counts, *(array.reshape(len(counts), -1) for array in codes)
            return (
                requesters,
                trie.LookupResult(*(array.take(indices, axis=0) for array in arrays)),
                offsets,
            )
    raise RuntimeError(
        "a repeated task read its documents in another order; store them first"
    )


def _aggregate_scores(model: NgramModel, answers: pa.Table) -> pa.Table:
    docs, (counts, probability_codes, backoff_codes), offsets = _restore_request_order(
        answers
    )
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    unigram = (counts + UNIGRAM_PRIOR) / (
        model.tokens + UNIGRAM_PRIOR * (model.vocabulary + 1)
    )
    interpolated = unigram.copy()
    for lag in range(1, model.order):
        discounted = trie.PROBABILITIES.take(probability_codes[:-lag, lag - 1])
        backoff = trie.PROBABILITIES.take(backoff_codes[:-lag, lag - 1])
        interpolated[lag:] = np.where(
            positions[lag:] >= lag,
            discounted + backoff * interpolated[lag:],
            interpolated[lag:],
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": lengths - 1,
            "n_known": list_sums((counts > 0) & (positions > 0), offsets, np.int64),
            "base_score": list_sums(np.log10(unigram) * (positions > 0), offsets),
            "score": list_sums(
                np.log10(np.minimum(interpolated, 1)) * (positions > 0), offsets
            ),
        }
    )
