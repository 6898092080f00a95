"""Extract the main text of web pages using equivalence-class template inference.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). Tokens that a
host's template emits together occur equally often on every page, so they share an occurrence
vector. Spark aggregates a hash of each token's vector, groups the frequent tokens by that hash and
checks that each class has a consistent token order. The valid classes are nested into a template.
Whatever the template does not cover is a slot, and the slots inside the article are extracted.

Only token statistics are shuffled, and they are partially aggregated before the shuffle. This
limits skew: even a host with a third of all pages sends a single task no more than a few average
pages' worth of tokens.
"""

from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfspark.llm.pages.deduction import infer_template, infer_single_page_template
from shelfspark.llm.pages.markup import tokenize
from shelfspark.llm.pages.roles import TokenRole, page_roles
from shelfspark.llm.pages.template import Template
from shelfspark.llm.tasks import map_chunks, map_groups, map_texts
from shelfspark.operators.joins import attach, broadcast_if_small
from shelfspark.sinks.workspace import materialize

MIN_PAGES = 2
MIN_SHARE = 0.2

_PAGE_ROLE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "kind": pa.string(),
        "parent": pa.int64(),
        "label": pa.int8(),
        "first": pa.int32(),
        "occurrences": pa.int32(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
    }
)
_TOKEN_SET_FIELDS = Template._fields[2:]
_TEMPLATE_SCHEMA = pa.schema(
    dict.fromkeys(["host", "article", "core"], pa.int64())
    | dict.fromkeys(_TOKEN_SET_FIELDS, pa.list_(pa.int64()))
)


def learn_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Learn at most one template per host from ``pages`` (``url``, ``html``).

    A token is a template candidate if it appears on at least ``min_pages`` pages and on at least
    the fraction ``min_share`` of the host's pages. Pages without a host are ignored.
    """
    roles = map_texts(
        _extract_roles,
        "html",
        from_arrow_type(pa.list_(_PAGE_ROLE_TYPE)).simpleString(),
    )
    keyed_pages = pages.select(_host_key().alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    page_id = F.monotonically_increasing_id().alias("page")
    parsed_pages = materialize(keyed_pages.select("host", page_id, roles.alias("all")))
    page_tokens = parsed_pages.select("host", "page", F.inline("all"))

    token_stats = page_tokens.groupBy("host", "token", "kind", "parent").agg(
        F.bit_xor(F.xxhash64("page", "occurrences")).alias("vector"),
        F.count("*").alias("pages"),
        F.min("label").alias("label"),
        *(F.sum(name).alias(name) for name in ("occurrences", "chars", "link_chars")),
    )
    page_counts = parsed_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = attach(
        token_stats.where(F.col("pages") >= min_pages), page_counts, "host"
    )
    frequent_tokens = candidates.where(
        F.col("pages") >= min_share * F.col("host_pages")
    )
    frequent_tokens = materialize(frequent_tokens.drop("host_pages"))
    checked_tokens = attach(
        frequent_tokens,
        _check_class_order(page_tokens, frequent_tokens),
        ["host", "vector"],
    )
    schema = from_arrow_schema(_TEMPLATE_SCHEMA).toDDL()
    return materialize(
        map_groups(checked_tokens, ["host"], _infer_host_template, schema)
    )


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``by_template`` for each page.

    Text blocks have their character references decoded and their whitespace collapsed, and are
    joined by blank lines. Null or empty HTML yields an empty string. If a page's host has no
    template, or the page does not match it, extraction falls back to a template inferred from that
    page alone. Duplicate rows are preserved, other columns are ignored, and empty input yields
    empty output. Runtime is linear in page length, regardless of nesting depth.
    """
    templates = learn_templates(pages) if templates is None else templates
    keyed_pages = pages.select(
        "page_id", "url", F.col("html").alias("text"), _host_key().alias("host")
    )
    joined = attach(keyed_pages, broadcast_if_small(templates), "host", "left")
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, by_template boolean"
    return map_chunks(joined, _extract_article_batches, schema)


def _host_key() -> Column:
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(F.lower(hostname)))


def _extract_roles(pages: pa.Array) -> pa.Array:
    as_tuple = attrgetter(*_PAGE_ROLE_TYPE.names)
    roles_per_page = (page_roles(tokenize(page)).values() for page in pages.to_pylist())
    return pa.array(
        [list(map(as_tuple, roles)) for roles in roles_per_page],
        pa.list_(_PAGE_ROLE_TYPE),
    )


def _check_class_order(page_tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Flag each equivalence class whose tokens first appear in the same order on all its pages."""
    classes = broadcast_if_small(frequent_tokens).select("host", "token", "vector")
    members = attach(
        page_tokens.select("host", "page", "token", "first"), classes, ["host", "token"]
    )
    sequence = F.sort_array(F.collect_list(F.struct("first", "token")))["token"]
    order_hashes = members.groupBy("page", "host", "vector").agg(
        F.xxhash64(sequence).alias("order")
    )
    return order_hashes.groupBy("host", "vector").agg(
        (F.min("order") == F.max("order")).alias("ordered")
    )


def _infer_host_template(tokens: pa.Table) -> pa.Table:
    rows = tokens.drop_columns("host").to_pylist()
    template = infer_template({row["token"]: TokenRole(**row) for row in rows})
    template_rows = (
        [{"host": tokens["host"][0].as_py(), **template._asdict()}] if template else []
    )
    return pa.Table.from_pylist(template_rows, _TEMPLATE_SCHEMA)


def _extract_article_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunks:
        texts, by_template = [], []
        for page in batch.select(["text", *Template._fields]).to_pylist():
            tokens, blocks = tokenize(page["text"]), None
            if page["article"] is not None:
                token_sets = (set(page[name]) for name in _TOKEN_SET_FIELDS)
                blocks = Template(page["article"], page["core"], *token_sets).extract(
                    tokens
                )
            by_template.append(blocks is not None)
            if blocks is None and (fallback := infer_single_page_template(tokens)):
                blocks = fallback.extract(tokens)
            texts.append("\n\n".join(blocks or []))
        result = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield result.append_column("by_template", pa.array(by_template, pa.bool_()))
