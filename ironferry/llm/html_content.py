"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed so that short lines benefit from their neighbours' ratios, and a threshold
splits the smoothed ratios into two clusters: dense and sparse lines. The element with the most dense text is selected
as the article, and the region spanned by its dense lines is returned.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ironferry.llm.batches import apply_text_udf
from ironferry.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    Block,
    Line,
    MarkupHint,
    Page,
    parse_page,
)

SMOOTHING_SIGMA = 1.0
# Lines with more than this fraction of their text in links are treated as menus.
MENU_LINK_DENSITY = 2 / 3
# Score multiplier for text in a marked article, applied again if the headline introduces it.
PREFERENCE_FACTOR = 4
# Weight of sparse text, so that very short articles are not missed.
SPARSE_WEIGHT = 0.4
# Maximum number of lines in a reader comment, and maximum length of its leading or trailing signature.
COMMENT_LINES, SIGNATURE_CHARS = 8, 60
# Maximum number of lines from the headline to the body, and maximum depth of body parts below their common ancestor.
LEAD_LINES = 5
PART_LEVELS = 3

# Labels for reader comments, teasers and adverts in English, French, German and Spanish.
COMMENTS_LABEL = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments?|responses|replies|commentaires?|kommentare?|comentarios?)( ?\(?\d+\)?)?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories):?"
)
ADVERT_LABEL = re.compile(
    r"(?i)(advert|advertisement|sponsored|publicité|anzeige|werbung|publicidad):?"
)


def gaussian_smooth(values: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, truncated and renormalised at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimises within-cluster variance."""
    if len(values) < 2:
        return values[0]
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(values))
    centred_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        np.argmax(centred_sums**2 / (lower_counts * lower_counts[::-1])) + 1
    ]


def _self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _matches_page_title(page: Page, heading: Line) -> bool:
    """Return whether a heading makes up at least half of the page title and is not the site name in the page header."""
    ancestors = islice(_self_and_ancestors(heading.block), PART_LEVELS + 1)
    in_page_header = any(
        block.mark is MarkupHint.HEADER and block.parent.tag in ("html", "body")
        for block in ancestors
    )
    return (
        not in_page_header
        and 2 * len(heading.text) >= len(page.title)
        and heading.text in page.title
    )


def _is_sentence(line: Line) -> bool:
    """Return whether a line is a paragraph that ends in a full stop and has other text outside its links."""
    return (
        line.block.tag == "p"
        and line.text.endswith(".")
        and line.link_chars < len(line.text) - 1
    )


class _PageLayout:
    """Classifies a page's lines as ``usable`` (not boilerplate or menus) and ``dense`` (high text-to-tag ratio)."""

    def __init__(self, page: Page):
        self._page, self._lines = page, page.lines
        self._chars, link_chars, tag_counts = np.array(
            [(len(line.text), line.link_chars, line.tags) for line in page.lines]
        ).T
        self._is_heading = np.array([line.block.tag in HEADINGS for line in page.lines])
        # A headline often links to its own page, which should not classify it as a menu.
        link_chars *= [
            not (is_heading and _matches_page_title(page, line))
            for line, is_heading in zip(page.lines, self._is_heading)
        ]
        self._holders = self._line_holders()
        is_container_text = [line.block.tag in CONTAINERS for line in page.lines]
        self._is_signature = (
            (self._chars <= SIGNATURE_CHARS)
            & ((link_chars > 0) | is_container_text)
            & ~self._is_heading
        )
        self._is_prose = (self._chars > SIGNATURE_CHARS) & [
            line.block.tag == "p" for line in page.lines
        ]
        # In an article header, headings and the lead paragraph are content; bylines and dates are not.
        is_lead = self._covered(self._marked(MarkupHint.ARTICLE)) & (
            self._is_heading | self._is_prose
        )
        in_header = self._covered(self._marked(MarkupHint.HEADER)) & ~is_lead
        is_boilerplate = self._covered(self._furniture())
        self.usable = ~is_boilerplate & (link_chars <= MENU_LINK_DENSITY * self._chars)
        self._headline = self._find_headline(in_header)
        self._is_candidate = is_candidate = self.usable & ~in_header
        # Use a log scale so that one very long paragraph does not form its own cluster.
        densities = gaussian_smooth(
            np.log1p(is_candidate * (self._chars - link_chars) / tag_counts)
        )
        self.dense = is_candidate & (
            densities
            >= min(cluster_threshold(densities), densities[is_candidate].max(initial=0))
        )
        self.usable |= ~is_boilerplate & (
            self._covered(self._data_rows()) | list(map(_is_sentence, page.lines))
        )
        self.usable &= ~in_header | self._is_heading

    def _line_holders(self) -> list[Block]:
        """Return the innermost container of each line, skipping single-line wrappers."""
        containers = {}
        for block in self._page.blocks:
            is_container = block.mark is MarkupHint.ARTICLE or (
                block.tag in CONTAINERS and block.end - block.start > 1
            )
            containers[block] = (
                block if is_container or not block.parent else containers[block.parent]
            )
        return [containers[line.block] for line in self._lines]

    def _marked(self, *hints: MarkupHint) -> list[slice]:
        return [block.lines for block in self._page.blocks if block.mark in hints]

    def _covered(self, ranges: Iterable[slice]) -> np.ndarray:
        deltas = [0] * (len(self._lines) + 1)
        for span in ranges:
            deltas[span.start] += 1
            deltas[span.stop] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def _data_rows(self) -> Iterator[slice]:
        """Yield table rows with one line per cell, not all of them links. Their linked cells are data, not menus."""
        cell_counts = Counter(
            block.parent for block in self._page.blocks if block.end - block.start == 1
        )
        for row, count in cell_counts.items():
            if (
                row
                and row.tag == "tr"
                and count == row.end - row.start
                and self.usable[row.lines].any()
            ):
                yield row.lines

    def _nested_articles(self) -> Iterator[slice]:
        """Yield nested articles that follow the outer article's prose, the HTML convention for comments and teasers."""
        outermost: dict[Block | None, Block | None] = {None: None}
        for block in self._page.blocks:
            outermost[block] = outermost[block.parent] or (
                block if block.tag == "article" else None
            )
        nested = [
            block
            for block in self._page.blocks
            if block.tag == "article" and outermost[block] is not block
        ]
        cum_prose = np.append(
            0,
            np.cumsum(self._is_prose & ~self._covered(block.lines for block in nested)),
        )
        return (
            block.lines
            for block in nested
            if cum_prose[block.start] > cum_prose[outermost[block].start]
        )

    def _core(self) -> np.ndarray:
        """Return a mask of core content lines, which are not expected inside boilerplate.

        Use the main element and ``h1`` headings, falling back to headings that match the page title, then to the
        article if there is exactly one.
        """
        is_core = self._covered(self._marked(MarkupHint.MAIN)) | [
            line.block.tag == "h1" for line in self._lines
        ]
        if not is_core.any():
            is_core = np.array(
                [
                    line.block.tag in HEADINGS and _matches_page_title(self._page, line)
                    for line in self._lines
                ]
            )
        articles = self._marked(MarkupHint.ARTICLE)
        return (
            self._covered(articles)
            if len(articles) == 1 and not is_core.any()
            else is_core
        )

    def _signed_series(self) -> Iterator[slice]:
        """Yield runs of short, similar siblings that all have signatures, to detect comments under any class name."""
        sibling_groups = defaultdict(list)
        for block in self._page.blocks[1:]:
            if block.end - block.start > 1 and (
                block.tag in CONTAINERS or block.tag == "li"
            ):
                sibling_groups[block.parent, block.tag, block.classes].append(block)
        for blocks in (blocks for blocks in sibling_groups.values() if len(blocks) > 1):
            starts, ends = np.array([(block.start, block.end) for block in blocks]).T
            has_signatures = (
                self._is_signature[starts].all() or self._is_signature[ends - 1].all()
            )
            if (
                has_signatures
                and (ends - starts).max() <= COMMENT_LINES
                and (starts[1:] == ends[:-1]).all()
            ):
                yield slice(starts[0], ends[-1])

    def _furniture(self) -> Iterator[slice]:
        """Yield boilerplate line ranges, identified by markup, labels or signatures.

        A suspect element is exempt if it contains core content and more than a quarter of the page's text.
        """
        yield from self._marked(MarkupHint.FURNITURE)
        is_core = self._core()
        core_starts = is_core & ~np.append(False, is_core[:-1])
        cum_chars, cum_core = (
            np.append(0, np.cumsum(values)) for values in (self._chars, core_starts)
        )
        for span in self._marked(MarkupHint.SUSPECT):
            if (
                cum_core[span.stop] == cum_core[span.start]
                or 4 * (cum_chars[span.stop] - cum_chars[span.start]) <= cum_chars[-1]
            ):
                yield span
        yield from (
            span
            for span in self._signed_series()
            if cum_core[span.stop] == cum_core[span.start] > 0
        )
        yield from (
            span
            for span in self._nested_articles()
            if cum_core[span.stop] == cum_core[span.start]
        )
        for i, (line, container) in enumerate(zip(self._lines, self._holders)):
            starts_section = i == container.start
            if COMMENTS_LABEL.fullmatch(line.text):
                starts_section |= self._is_heading[i]
            elif not ADVERT_LABEL.fullmatch(line.text):
                continue
            if starts_section and i and cum_core[container.end] == cum_core[i]:
                yield slice(i, container.end)
            elif line.block.tag in CONTAINERS:
                yield slice(i, i + 1)

    def _find_headline(self, in_header: np.ndarray) -> int | None:
        """Return the line index of the heading matching the page title, else of the first ``h1`` outside a header."""
        headings = np.flatnonzero(self._is_heading & self.usable).tolist()
        title_matches = (
            i for i in headings if _matches_page_title(self._page, self._lines[i])
        )
        h1_headings = (
            i for i in headings if self._lines[i].block.tag == "h1" and not in_header[i]
        )
        return next(title_matches, next(h1_headings, None))

    def _leads_to(self, block: Block) -> bool:
        return (
            self._headline is not None
            and block.start - LEAD_LINES <= self._headline < block.end
        )

    def _headed_article(self) -> Block | None:
        """Return the marked article with prose and the unambiguous headline. It takes precedence over longer text."""
        if self._headline is None:
            return None
        headline = self._lines[self._headline]
        has_multiple_h1 = (
            self._is_candidate & [line.block.tag == "h1" for line in self._lines]
        ).sum() > 1
        article = next(
            (
                block
                for block in _self_and_ancestors(headline.block)
                if block.mark is MarkupHint.ARTICLE
            ),
            None,
        )
        if not article or (
            has_multiple_h1 and not _matches_page_title(self._page, headline)
        ):
            return None
        is_body = (
            self._is_prose
            & self._is_candidate
            & ~self._covered(self._marked(MarkupHint.HEADER))
        )
        return article if is_body[article.lines].any() else None

    def _body(self, weights: Counter[Block]) -> list[Block]:
        """Select the body: the highest-scoring element, its enclosing article, or all structurally similar parts."""
        if article := self._headed_article():
            return [article]
        in_article = self._covered(self._marked(MarkupHint.ARTICLE, MarkupHint.MAIN))

        def score_block(block: Block) -> float:
            if block.tag in ("html", "body"):
                return weights[block]
            is_marked = bool(in_article[block.start] and in_article[block.end - 1])
            has_headline = self._leads_to(block) and (
                is_marked or not in_article[self._headline]
            )
            return weights[block] * PREFERENCE_FACTOR ** (is_marked + has_headline)

        def has_same_structure(block: Block) -> bool:
            for reference, other in islice(
                zip(_self_and_ancestors(best), _self_and_ancestors(block)),
                PART_LEVELS + 1,
            ):
                if reference is other or (reference.tag, reference.classes) != (
                    other.tag,
                    other.classes,
                ):
                    return reference is other
            return False

        best = max(weights, key=score_block)
        if article := next(
            (
                block
                for block in _self_and_ancestors(best)
                if block.mark is MarkupHint.ARTICLE
            ),
            None,
        ):
            return [article]
        is_distinctive = best.classes or best.tag == "section"
        parts = (
            list(filter(has_same_structure, self._page.blocks))
            if is_distinctive
            else [best]
        )
        if not best.parent or not self._leads_to(best.parent):
            return parts
        if (
            best.parent.start <= self._headline < best.start
            and best.parent.tag not in ("html", "body")
        ):
            siblings = (
                block
                for block in self._page.blocks
                if block.parent is best.parent and block.tag == best.tag
            )
            parts += [
                block
                for block in siblings
                if block.start > self._headline and self.usable[block.lines].all()
            ]
        is_section = best.tag == "section" or self._lines[
            best.start
        ].block.tag in HEADINGS - {"h1"}
        return [*parts, best.parent] if is_section else parts

    def _anchors(self, parts: list[Block]) -> np.ndarray:
        """Return the indices of high-confidence body lines: direct text, plus dense lines unless direct text dominates."""
        body_blocks = set(parts)
        for block in self._page.blocks:
            if block.parent in body_blocks and (
                block.tag not in CONTAINERS or block.tag in ("section", "td")
            ):
                body_blocks.add(block)
        is_direct = self.usable & [line.block in body_blocks for line in self._lines]
        in_body = self._covered(part.lines for part in parts)
        is_dense = in_body & (
            self.dense if self.dense[in_body].any() else self._is_candidate
        )
        direct_dominates = (
            3 * self._chars[is_direct].sum() > self._chars[is_dense].sum()
        )
        return np.flatnonzero(
            is_direct
            if direct_dominates and parts[0].mark is not MarkupHint.ARTICLE
            else is_direct | is_dense
        )

    def content(self) -> list[int]:
        """Return the indices of the article's lines."""
        weights: Counter[Block] = Counter()
        for i in np.flatnonzero(self._is_candidate).tolist():
            weights[self._holders[i]] += len(self._lines[i].text) * (
                1 if self.dense[i] else SPARSE_WEIGHT
            )
        if not weights:
            return []
        anchors = self._anchors(self._body(weights))
        first, last, lead = anchors[0], anchors[-1], []
        if self._headline is not None and first - LEAD_LINES <= self._headline < first:
            lead = [
                self._headline,
                *(i for i in range(self._headline + 1, first) if self.dense[i]),
            ]
        return lead + [i for i in range(first, last + 1) if self.usable[i]]


def extract_article_text(html: str) -> str:
    """Return the text of a page's article, one block per line."""
    page = parse_page(html)
    return (
        "\n".join(page.lines[i].text for i in _PageLayout(page).content())
        if page.lines
        else ""
    )


def _extract_article_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_article_text(html) for html in pages.to_pylist()], pa.string()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each ``(page_id, url, html)`` row, returning ``(page_id, url, text, n_chars)``.

    The whole page is parsed. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. The text is empty if the page is null, empty or has no article. Ties between
    candidate articles go to the first. Duplicate rows are each processed, null ids and URLs are preserved, other
    columns are ignored, and empty input produces no rows. No shuffle is required.
    """
    texts = pages.select(
        "page_id",
        "url",
        apply_text_udf(_extract_article_batch, "string", column="html").alias("text"),
    )
    return texts.withColumn("n_chars", expr("bigint(length(text))"))
