"""Extract the main text of pages using templates inferred from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element role or a (role, text) pair. Its occurrence vector holds its count on each of the host's pages.
Tokens generated by the same template fragment have equal vectors and form an equivalence class. A class is valid if it
is frequent, contains markup, and has a consistent token order across pages. Roles are DOM paths, so the valid classes
nest into a tree whose gaps are the slots for page-specific content.

Vectors are never materialized: each is identified by the XOR of its entries' hashes. This allows partial aggregation,
so no task has to hold all of a host's pages.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from creaseline.llm.frames import join_results, staged, sanitize_text, with_text_results
from creaseline.llm.html_page import PAGE_ROLE, parse_page
from creaseline.llm.html_slots import (
    Template,
    RoleStats,
    extract_article_blocks,
    compute_role_stats,
)

# Minimum fraction of an equivalence class's pages that must have the same token order.
_MIN_ORDERED_SHARE = 0.8
# Minimum fraction of a host's pages a text must appear on to count as fixed. Rarer text may be a duplicated article.
_MIN_FIXED_SHARE = 0.5
_TOKENS_SCHEMA = "tokens ARRAY<STRUCT<token: BIGINT, role: BIGINT, times: INT, prose: INT, links: INT>>"


def infer_templates(
    pages: DataFrame,
    *,
    min_pages: int = 5,
    min_share: float = 0.1,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per host with a template: the host as `key` and its valid classes' tokens as a JSON `template`.

    A class is frequent if it appears on at least `min_pages` pages and `min_share` of the host's pages, so a template
    has at most 1 / `min_share` times as many tokens as an average page. Pages with identical tokens are deduplicated.
    Pages whose URL has no host are ignored, and null HTML is treated as an empty page.
    """
    keyed_pages = pages.select(
        _extract_host(url_column).alias("key"), col(html_column).alias("html")
    ).filter(col("key") != "")
    tokenized = with_text_results(
        keyed_pages, "html", _tokenize_pages, _TOKENS_SCHEMA
    ).drop("html")
    tokenized = staged(
        tokenized.withColumn("page", xxhash64("tokens")).dropDuplicates(["key", "page"])
    )
    occurrences = tokenized.select("key", "page", posexplode("tokens")).select(
        "key", "page", "pos", "col.*"
    )

    token_stats = occurrences.groupBy("key", "token", "role").agg(
        bit_xor(xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.max("times").alias("most"),
        F.sum("prose").alias("prose"),
        F.sum("links").alias("links"),
    )
    recurring = staged(token_stats.filter(col("pages") > 1))
    is_markup = col("token") == col("role")
    host_sizes = recurring.filter(col("token") == PAGE_ROLE).select(
        "key", col("pages").alias("host_pages")
    )
    candidates = recurring.filter(col("pages") >= min_pages).join(host_sizes, "key")
    # Repartition separately so Spark can still split a large host's skewed partition in the join.
    frequent = candidates.filter(
        col("pages") >= col("host_pages") * min_share
    ).repartition("key", "vector")
    has_markup = bool_or(is_markup).over(Window.partitionBy("key", "vector"))
    class_members = staged(
        frequent.withColumn("holds_markup", has_markup).filter("holds_markup")
    )

    repeated_chars = (
        recurring.filter(~is_markup)
        .groupBy("key", col("role").alias("token"))
        .agg(F.sum("prose").alias("echo"))
    )
    valid_tokens = class_members.join(
        _ordered_classes(occurrences, class_members), ["key", "vector"], "left_semi"
    )
    valid_tokens = valid_tokens.filter(
        is_markup | (col("pages") >= col("host_pages") * _MIN_FIXED_SHARE)
    )
    page_averages = (
        (coalesce(name, lit(0)) / col("pages")).alias(name)
        for name in ("prose", "links", "echo")
    )
    node = struct(
        "token",
        when(is_markup, struct("vector", "most", *page_averages)).alias("usage"),
    )
    nodes_by_host = valid_tokens.join(repeated_chars, ["key", "token"], "left").groupBy(
        "key"
    )
    return staged(
        nodes_by_host.agg(to_json(sort_array(collect_list(node))).alias("template"))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column containing each page's article blocks in document order, joined by newlines.

    HTML entities are decoded and whitespace within each block is collapsed. If the URL is null or the host has no
    template, extraction uses only the page's own structure. Null, empty and boilerplate-only pages yield an empty
    string. Pages are parsed in full regardless of length, nesting depth or malformed markup. Duplicate rows are
    preserved, and ties between slots go to the first one.
    """

    def extract_batch(htmls: pa.Array, template_jsons: pa.Array) -> pa.Array:
        encoded = template_jsons.fill_null("[]").dictionary_encode()
        parsed_templates = [
            _parse_template(template_json)
            for template_json in encoded.dictionary.to_pylist()
        ]
        pairs = zip(htmls, encoded.indices.to_pylist(), strict=True)
        articles = (
            extract_article_blocks(*parse_page(html.as_py()), parsed_templates[idx])
            for html, idx in pairs
        )
        return pa.array(
            ("\n".join(block.text for block in blocks) for blocks in articles),
            pa.string(),
        )

    def build_columns(template_row: Column) -> dict[str, Column]:
        return {
            "text": arrow_udf(extract_batch, "string")(
                sanitize_text(html_column), template_row["template"]
            )
        }

    return join_results(pages, _extract_host(url_column), templates, build_columns)


def _extract_host(url_column: str) -> Column:
    return lower(
        regexp_extract(
            sanitize_text(url_column), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#]*)", 1
        )
    )


def _tokenize_pages(htmls: pa.Array) -> dict[str, list]:
    """Return each page's distinct tokens: role tokens, then text tokens, both in order of first occurrence."""
    page_tokens = []
    for html in htmls.to_pylist():
        elements, blocks = parse_page(html)
        stats_by_role = compute_role_stats(elements, blocks)
        role_tokens = [
            (role, role, stats.most, int(stats.prose), int(stats.links))
            for role, stats in stats_by_role.items()
        ]
        text_counts = Counter((block.token, block.element.role) for block in blocks)
        prose_chars = {block.token: block.prose_chars for block in blocks}
        page_tokens.append(
            role_tokens
            + [
                (token, role, count, count * prose_chars[token], 0)
                for (token, role), count in text_counts.items()
            ]
        )
    return {"tokens": page_tokens}


def _ordered_classes(occurrences: DataFrame, class_members: DataFrame) -> DataFrame:
    """Return the equivalence classes with the same token order on at least `_MIN_ORDERED_SHARE` of their pages."""
    positions = occurrences.join(
        class_members.select("key", "token", "vector"), ["key", "token"]
    )
    order_hash = xxhash64(sort_array(collect_list(struct("pos", "token")))["token"])
    order_counts = (
        positions.groupBy("key", "vector", "page")
        .agg(order_hash.alias("order"))
        .groupBy("key", "vector", "order")
        .count()
    )
    is_consistent = F.max("count") >= F.sum("count") * _MIN_ORDERED_SHARE
    return (
        order_counts.groupBy("key", "vector")
        .agg(is_consistent.alias("agreed"))
        .filter("agreed")
    )


def _parse_template(template_json: str) -> Template:
    nodes = json.loads(template_json)
    roles = {
        node["token"]: RoleStats(**node["usage"]) for node in nodes if "usage" in node
    }
    return Template(
        roles, frozenset(node["token"] for node in nodes if "usage" not in node)
    )
