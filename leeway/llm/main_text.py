"""Extract the main text of web pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, weighted by how often similar tokens fall inside the main text of
labelled pages. A single linear scan then finds the contiguous region with the maximum sum.

A token's *feature* is its kind plus its *zone*: inside or outside the article if the page marks one, and otherwise
inside or outside the *core*, the element that, together with similar elements, directly contains the most prose.

Within an article, a class, id or role that suggests boilerplate gives words a second feature: that *hint* plus their
kind. A contiguous region cannot skip an ad, so these elements are classified by their hint features before the scan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from leeway.functions.draws import Draw
from leeway.llm.html_tokens import (
    CONTAINER_TAGS,
    NAMED,
    PARTLY_NAMED,
    Page,
    Token,
    parse_page,
)
from leeway.llm.rows import ShieldedTable, select_columns

MAX_TRAINING_PAGES = 2000

# Penalty for a tag that never appears in the main text, relative to a score of 1 for a word that always does.
_TAG_COST = 6.5
# Weight of each feature's prior, as a pseudocount of labelled tokens.
_PRIOR_TOKENS = 20


@dataclass(frozen=True)
class Weights:
    """Labelled token counts as (inside main text, total), keyed by (zone or hint, kind)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, zone: str, kind: str) -> float:
        """Return the score of a single tag or word."""
        probability = self._share(zone, kind)
        return -_TAG_COST * (1 - probability) if kind.startswith("<") else probability

    def merit(self, token: Token) -> float:
        """Return a hinted token's expected number of words inside the main text minus those outside it."""
        return token.words * (2 * self._share(token.hint, token.kind) - 1)

    def _share(self, zone: str, kind: str) -> float:
        inside, total = self.counts.get((zone, kind), (0, 0))
        return (inside + _PRIOR_TOKENS * _prior_probability(zone, kind)) / (
            total + _PRIOR_TOKENS
        )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``, without a shuffle.

    Blocks that overlap the highest-scoring region are joined with newlines in page order, with character references
    decoded and whitespace collapsed. Scripts, styles and elements marked up as boilerplate (menus, ads, forms,
    comments, etc.) are removed even inside the region. Within an article, the weights determine whether a class, id
    or role actually indicates boilerplate.

    Null html and pages without words produce an empty string. Pages are parsed in full, however long or malformed.
    Rows are processed independently, so duplicates and empty DataFrames need no special handling. Other columns pass
    through, except that an existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in _decode_strings(html)], pa.string()
        )

    shielded = ShieldedTable(pages, "html")
    return shielded.restore(
        shielded.rows.withColumn("text", extract_text(col("html").cast("binary"))),
        "text",
    )


def fit_weights(training_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Weights:
    """Fit weights on a deterministic sample of at most ``max_pages`` rows of ``html`` and optional ``main_text``.

    If ``main_text`` is null or the column is missing, the content of the page's ``<article>`` is used as the label.
    Pages with neither are ignored, and with no labelled pages the weights fall back to the priors. Hints are learned
    only from an explicit ``main_text``, since an ``<article>`` also contains its ads.
    """
    columns = ["html", "main_text"] if "main_text" in training_df.columns else ["html"]
    pages = select_columns(training_df, *columns).withColumn(
        "lot", Draw(["html"], purpose="training pages").uniform()
    )
    sample = (
        pages.filter(col("lot") * pages.count() <= 2 * max_pages)
        .orderBy("lot")
        .limit(max_pages)
    )
    ground_truth = col("main_text") if "main_text" in columns else lit(None)
    sample = sample.select(
        col("html").cast("binary"), ground_truth.cast("string").alias("main_text")
    )
    counts = sample.mapInArrow(
        _count_features, "zone string, kind string, inside long, total long"
    )
    totals = counts.groupBy("zone", "kind").sum("inside", "total").collect()
    return Weights(
        {(zone, kind): (inside, total) for zone, kind, inside, total in totals}
    )


def main_text(html: str, weights: Weights) -> str:
    page = parse_page(html, weights.merit)
    features = _features(page, page.article is not None)
    scores = {feature: weights.score(*feature) for feature in set(features)}
    region = max_sum_region(
        [
            scores[feature] * _token_size(token)
            for feature, token in zip(features, page.tokens)
        ]
    )
    blocks = _blocks(page.tokens)
    return "\n".join(
        text
        for span, text in blocks
        if span.start < region.stop and region.start < span.stop
    )


def max_sum_region(scores: Sequence[float]) -> range:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _prior_probability(zone: str, kind: str) -> float:
    """Return the prior probability that a token with this zone and kind is inside the main text."""
    if zone in ("article", "beside article"):
        return 0.99 if zone == "article" else 0.02
    if zone.startswith(NAMED):
        return 0.1
    if zone.startswith(PARTLY_NAMED):
        return _prior_probability("core", kind)
    tag_name = kind.strip("</>")
    is_core = zone == "core"
    if not kind.startswith("<"):
        return {"link": 0.2, "loose": 0.6}.get(kind, 0.95) * (
            1 if is_core or kind == "title" else 0.1
        )
    if tag_name in CONTAINER_TAGS or tag_name == "furniture":
        return 0.97 if is_core else 0.6
    return 0.85 if tag_name == "a" else 0.98 if is_core else 0.9


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, total = Counter(), Counter()
    for batch in batches:
        for html, ground_truth in zip(
            _decode_strings(batch["html"]), batch["main_text"].to_pylist()
        ):
            hint_scores = Counter()
            for token, is_inside in _labelled_hints(html, ground_truth):
                total[token.hint, token.kind] += token.words
                inside[token.hint, token.kind] += token.words * is_inside
                hint_scores[token] = token.words if is_inside else -token.words
            page = parse_page(
                html,
                Weights().merit if ground_truth is None else hint_scores.__getitem__,
            )
            if not (region := _labelled_region(page, ground_truth)):
                continue
            # A page with article markup also serves as a training example for pages without it.
            for use_article in {False, page.article is not None}:
                for index, (feature, token) in enumerate(
                    zip(_features(page, use_article), page.tokens)
                ):
                    total[feature] += _token_size(token)
                    inside[feature] += _token_size(token) * (index in region)
    if total:
        rows = [(*feature, inside[feature], count) for feature, count in total.items()]
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["zone", "kind", "inside", "total"]
        )


def _labelled_hints(
    html: str, ground_truth: str | None
) -> Iterator[tuple[Token, bool]]:
    """Yield each text token that has a hint, and whether its block matches a line of the ground truth."""
    if ground_truth is None:
        return
    tokens = parse_page(html, lambda token: 0).tokens
    lines = _normalized_lines(ground_truth)
    for span, text in _blocks(tokens):
        yield from (
            (token, text in lines)
            for token in tokens[span.start : span.stop]
            if token.hint and token.words
        )


def _normalized_lines(text: str) -> set[str]:
    return {" ".join(line.split()) for line in text.splitlines()}


def _labelled_region(page: Page, ground_truth: str | None) -> range | None:
    """Return the token range matching the ground truth, extended over adjacent tags within the article or core."""
    if ground_truth is None:
        return page.article
    lines = _normalized_lines(ground_truth)
    match_scores = [0] * len(page.tokens)
    for span, text in _blocks(page.tokens):
        match_scores[span.start : span.stop] = [
            page.tokens[index].words * (1 if text in lines else -1) for index in span
        ]
    if not (region := max_sum_region(match_scores)):
        return None
    start = region.start
    stop = region.stop
    bounds = page.article or page.core
    while start - 1 in bounds and not page.tokens[start - 1].words:
        start -= 1
    while stop in bounds and not page.tokens[stop].words:
        stop += 1
    return range(start, stop)


def _features(page: Page, use_article: bool) -> list[tuple[str, str]]:
    span, inner_zone, outer_zone = (
        (page.article, "article", "beside article")
        if use_article
        else (page.core, "core", "beside core")
    )
    return [
        (inner_zone if index in span else outer_zone, token.kind)
        for index, token in enumerate(page.tokens)
    ]


def _blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    start = 0
    for stop in [
        *(index for index, token in enumerate(tokens) if token.breaks),
        len(tokens),
    ]:
        if stop > start and (
            text := " ".join(
                "".join([token.text for token in tokens[start:stop]]).split()
            )
        ):
            yield range(start, stop), text
        start = stop + 1


def _token_size(token: Token) -> int:
    return 1 if token.kind[0] == "<" else token.words


def _decode_strings(encoded: pa.Array) -> Iterator[str]:
    return ((value.as_py() or b"").decode(errors="replace") for value in encoded)
