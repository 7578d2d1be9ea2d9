"""Extract the main content of web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path, and have far more text and punctuation than
the blocks of any other path (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013).

1. Aggregate: measure non-link text and punctuation per path, in total and per block.
2. Smooth: group paths that differ only in prose tags, such as an article's headings, lists and
   paragraphs, into a region, and interpolate each path's ratios with those of the region's best.
3. Combine: score each path as the geometric mean of its four ratios.
4. Threshold: compare each score to the lead path (the best path near the headline), decaying with
   tree distance from it. Elements of the headline's own article do not decay at any nesting depth.

Elements that the markup identifies as boilerplate are ignored. Pages are processed independently,
so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.corpus import sanitize_text
from starmart.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Element, Page

# Weight of a region's best path when smoothing the ratios of its other paths.
SMOOTHING = 0.8
# Score multiplier per step of tree distance from the headline or the lead path.
DISTANCE_DECAY = 0.5
# Minimum fraction of the lead path's score for a path to count as content.
THRESHOLD = 0.3
# Blocks with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.6

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert banner byline complementary consent contentinfo copyright dialog disclaimer "
    "discussion foot gdpr header masthead menu modal nav navbar navigation notice pager pagination "
    "popup promo recommended related replies reply respond responses search share sharing signup "
    "social subscribe toolbar widget".split()
)
# Boilerplate indicators that also match within a word, as in "commentlist".
_BOILERPLATE_STEMS = re.compile(
    "^ads?(?:box|slot|unit)|advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar"
    "|sponsor"
)
# Modifiers such as "has-comments" or "tag-social" describe a property of an element, not its role.
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:category|has|no|tag|with|without)[-_]\S*")
# Prose tags that often have their own wrapper element.
_WRAPPED_PROSE = HEADINGS | frozenset("blockquote dl figure ol pre table ul".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_PUNCTUATION = ".,;:!?。，、；：！？،؛؟।"
_MAX_LABEL_CHARS = 80
_MAX_DISTANCE = math.floor(math.log(THRESHOLD, DISTANCE_DECAY))


class _LayoutContext(NamedTuple):
    """An element's layout container (`holder`) and that container's region.

    `furniture` flags boilerplate. `record` is the enclosing multi-block container or list item, and
    `article` is the outermost enclosing article element.
    """

    holder: Element
    region: Hashable
    furniture: bool = False
    record: Element | None = None
    article: Element | None = None


def extract_pages(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of `html` for each row, including duplicates.

    Null html is treated as an empty page, and pages are never truncated. Ties for the lead path go
    to the first one. Other columns are ignored, and empty input returns no rows.
    """
    return pages_df.select(
        "page_id", "url", extract_main_text(sanitize_text("html")).alias("text")
    )


def extract_main_text(html_col: Column) -> Column:
    """Apply `extract_text` to a non-null HTML column."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(page.as_py()) for page in pages], pa.string())

    return extract(html_col)


def extract_text(html: str) -> str:
    """Return the article's blocks, including the headline, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    page that is empty, or has only links and boilerplate, returns an empty string.
    """
    page = Page(html)
    signals = _find_boilerplate_signals(page)
    headline = _find_headline(page, signals)
    contexts = _build_layout_contexts(page, signals, headline)
    candidates = [
        block for block in page.blocks if not contexts[block.element].furniture
    ]
    blocks = [block for block in candidates if block.link_share <= MAX_LINK_DENSITY]
    if main_article := headline and contexts[headline.element].article:
        article_blocks = [
            block for block in blocks if contexts[block.element].article is main_article
        ]
        if any(block.element.tag not in HEADINGS for block in article_blocks):
            blocks = article_blocks
    content = {headline} | (
        _select_content_blocks(page, blocks, contexts, headline) if blocks else set()
    )
    content |= _find_linked_prose(candidates, content, contexts)
    return "\n".join(block.text for block in page.blocks if block in content)


def _select_content_blocks(
    page: Page,
    blocks: list[Block],
    contexts: dict[Element, _LayoutContext],
    headline: Block | None,
) -> set[Block]:
    """Select the blocks whose tag paths meet the score threshold."""
    scores, densities = _score_tag_paths(blocks, contexts)
    lead = _find_lead_block(blocks, scores, contexts, headline)
    lead_context = contexts[lead.element]
    has_other_regions = any(
        contexts[block.element].region != lead_context.region for block in blocks
    )
    article_elements = (
        _find_article_elements(page, lead, headline) if has_other_regions else set()
    )

    def compute_relative_score(block: Block) -> float:
        context = contexts[block.element]
        if block.element in article_elements:
            # Use density too, so a long body doesn't penalise a short section such as an intro.
            return max(scores[block] / scores[lead], densities[block] / densities[lead])
        if lead_context.article and not context.article:
            return 0
        distance = (
            0
            if context.region == lead_context.region
            else _tree_distance(context.holder, lead_context.holder)
        )
        return min(scores[block] / scores[lead], 1) * DISTANCE_DECAY**distance

    selected = [
        i
        for i, block in enumerate(blocks)
        if compute_relative_score(block) >= THRESHOLD
    ]
    # For an article split into sections, also include the headings and lists between them.
    return {blocks[i] for i in selected} | {
        block
        for block in blocks[selected[0] : selected[-1]]
        if block.element.tag in PROSE_TAGS
        and contexts[block.element].holder is lead_context.holder.parent
    }


def _find_article_elements(
    page: Page, lead: Block, headline: Block | None
) -> set[Element]:
    """Find the elements in the headline's article or main element, falling back to its parent.

    Posts are excluded. A post is another article, or one of several similar records that all start
    with a label, such as comments that start with their author's name.
    """
    anchor = (headline or lead).element
    ancestors = _get_self_and_ancestors(anchor) | _get_self_and_ancestors(lead.element)
    common_ancestors = sorted(
        _get_self_and_ancestors(anchor) & _get_self_and_ancestors(lead.element),
        key=lambda element: element.depth,
    )
    scopes = [
        element
        for tag in ("article", "main")
        for element in common_ancestors
        if element.tag == tag
    ]
    if (
        headline
        and anchor.parent in common_ancestors
        and anchor.parent.tag not in ("body", "html")
    ):
        scopes.append(anchor.parent)
    article_elements = set(scopes[:1])
    records = _find_labelled_records(page)
    for element in page.elements:
        is_post = (
            element.tag == "article" or element in records
        ) and element not in ancestors
        if element.parent in article_elements and not is_post:
            article_elements.add(element)
    return article_elements


def _find_labelled_records(page: Page) -> set[Element]:
    """Find similar multi-block siblings that all start with a label, not a heading or sentence."""
    starts_with_label = {}
    siblings = defaultdict(list)
    for block in page.blocks:
        element = block.element
        is_label = element.tag not in HEADINGS and block.text[-1] not in _PUNCTUATION
        while element and element not in starts_with_label:
            starts_with_label[element] = (
                is_label and len(block.text) <= _MAX_LABEL_CHARS
            )
            if element.n_blocks > 1 and (
                element.tag == "li" or _is_layout_element(element)
            ):
                siblings[element.parent, element.path].append(element)
            element = element.parent
    groups = (group for group in siblings.values() if len(group) > 1)
    return {
        element
        for group in groups
        if all(map(starts_with_label.get, group))
        for element in group
    }


def _find_linked_prose(
    blocks: list[Block], content: set[Block], contexts: dict[Element, _LayoutContext]
) -> set[Block]:
    """Find the article's link-heavy headings and paragraphs. Past its end, keep only sentences."""
    content_indices = [i for i, block in enumerate(blocks) if block in content]
    containers = {contexts[blocks[i].element].holder for i in content_indices}
    return {
        block
        for i, block in enumerate(blocks)
        if contexts[block.element].holder in containers
        and block.link_share > MAX_LINK_DENSITY
        and (block.element.tag == "p" or block.element.tag in HEADINGS)
        and i > content_indices[0]
        and (i < content_indices[-1] or block.text[-1] in _PUNCTUATION)
    }


def _find_lead_block(
    blocks: list[Block],
    scores: dict[Block, float],
    contexts: dict[Element, _LayoutContext],
    headline: Block | None,
) -> Block:
    """Return a block from the lead path, the best-scoring tag path near the headline.

    A path spanning many similar records, such as comments, is normalised to score as one record.
    """
    records = defaultdict(set)
    for context in (contexts[block.element] for block in blocks):
        records[context.region, context.record and context.record.path].add(
            context.record
        )

    def compute_lead_score(block: Block) -> float:
        container, region, _, record, _ = contexts[block.element]
        distance = (
            _tree_distance(container, contexts[headline.element].holder)
            if headline
            else 0
        )
        is_prose = block.element.tag not in HEADINGS
        n_records = len(records[region, record and record.path])
        return (
            is_prose * scores[block] / math.sqrt(n_records) * DISTANCE_DECAY**distance
        )

    return max(blocks, key=compute_lead_score)


def _score_tag_paths(
    blocks: list[Block], contexts: dict[Element, _LayoutContext]
) -> tuple[dict[Block, float], dict[Block, float]]:
    """Compute each block's tag-path score and density. Density uses only the per-block ratios."""
    regions = defaultdict(lambda: defaultdict(list))
    for block in blocks:
        regions[contexts[block.element].region][block.element.path].append(block)
    scores, densities = {}, {}
    for paths in regions.values():
        ratios = {
            path: _compute_text_stats(path_blocks)
            for path, path_blocks in paths.items()
        }
        best_ratios = max(ratios.values(), key=math.prod)
        for path, path_blocks in paths.items():
            pairs = zip(ratios[path], best_ratios, strict=True)
            smoothed = [
                (1 - SMOOTHING) * ratio + SMOOTHING * best for ratio, best in pairs
            ]
            scores |= dict.fromkeys(
                path_blocks, math.prod(smoothed) ** (1 / len(smoothed))
            )
            densities |= dict.fromkeys(
                path_blocks, math.sqrt(math.prod(smoothed[1::2]))
            )
    return scores, densities


def _compute_text_stats(blocks: list[Block]) -> tuple[float, ...]:
    text_length = sum(len(block.text) * (1 - block.link_share) for block in blocks)
    n_punctuation = 1 + sum(
        sum(map(block.text.count, _PUNCTUATION)) for block in blocks
    )
    return (
        text_length,
        text_length / len(blocks),
        n_punctuation,
        n_punctuation / len(blocks),
    )


def _find_headline(page: Page, signals: dict[Element, set[str]]) -> Block | None:
    """Find an article's h1, falling back to the heading that best matches the page title.

    A heading that is a link or inside a header is often the site name. It ranks last, and qualifies
    only if it covers most of the title and introduces content.
    """
    root = page.elements[0]
    inherited = {None: set()}
    in_article = {None: False}
    for element in page.elements:
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
        own_signals = signals[element] - ({"header"} if in_article[element] else set())
        is_wrapper = 2 * element.n_chars > root.n_chars and element.n_blocks > 1
        categories = (
            set()
            if is_wrapper
            else {signal if signal == "header" else "other" for signal in own_signals}
        )
        inherited[element] = inherited[element.parent] | categories
    title_words, ranks = set(page.title.split()), {}
    for block, next_block in pairwise([*page.blocks, None]):
        element = block.element
        if element.tag not in HEADINGS or "other" in inherited[element]:
            continue
        words = set(block.text.split())
        is_h1 = element.tag == "h1"
        is_article_heading = is_h1 and in_article[element] and not inherited[element]
        is_plain = block.link_share <= MAX_LINK_DENSITY and not inherited[element]
        if is_article_heading or (is_plain and (is_h1 or words <= title_words)):
            ranks[block] = is_article_heading, True, len(words & title_words), is_h1
        elif (
            words <= title_words
            and 2 * len(words) > len(title_words)
            and _introduces_content(block, next_block, signals)
        ):
            ranks[block] = False, False, len(words), is_h1
    return max(ranks, key=ranks.get, default=None)


def _introduces_content(
    heading: Block, next_block: Block | None, signals: dict[Element, set[str]]
) -> bool:
    """Check whether a heading, or its enclosing header, directly precedes a section's text."""
    section = heading.element.parent
    if "header" in signals[section]:
        section = section.parent
    return (
        next_block is not None
        and next_block.link_share <= MAX_LINK_DENSITY
        and next_block.element.parent in (section, heading.element.parent)
        and section.tag not in ("body", "html")
        and section.n_chars > 2 * (len(heading.text) + len(next_block.text))
    )


def _build_layout_contexts(
    page: Page, signals: dict[Element, set[str]], headline: Block | None
) -> dict[Element, _LayoutContext]:
    # An ancestor of the headline wraps the article, even if it is a form or named "widget".
    ancestors = _get_self_and_ancestors(headline and headline.element)
    root = page.elements[0]
    contexts = {root: _LayoutContext(root, 0)}
    regions = {}
    for element in page.elements[1:]:
        container, region, is_boilerplate, record, article = contexts[element.parent]
        own_signals = signals[element]
        is_page_wrapper = (
            not headline and element.n_chars == root.n_chars and element.n_blocks > 1
        )
        if is_page_wrapper or (
            element in ancestors and 2 * element.n_chars > element.parent.n_chars
        ):
            own_signals = set()
        is_boilerplate = is_boilerplate or bool(
            own_signals & {"header"} if element in ancestors else own_signals
        )
        if _is_layout_element(element):
            # Outside an article, unnamed elements share only a tag, so each gets its own region.
            is_section = element.parent.tag == "article" or element.tag == "section"
            can_group = is_section or element.n_blocks == 1 or element.kind
            kind = element.kind if element.tag == "div" else ""
            region_key = (
                (element.path, kind) if can_group and element.tag != "td" else element
            )
            container = element
            region = regions.setdefault((region, region_key), len(regions) + 1)
            record = element if element.n_blocks > 1 else None
        elif (
            element.tag in _WRAPPED_PROSE
            and container.parent
            and container.n_chars == element.n_chars
        ):
            container, region, _, record, _ = contexts[container.parent]
        elif element.tag == "li" and element.n_blocks > 1:
            record = element
        article = article or (element if element.tag == "article" else None)
        contexts[element] = _LayoutContext(
            container, region, is_boilerplate, record, article
        )
    return contexts


def _get_self_and_ancestors(element: Element | None) -> set[Element]:
    """Return an element and all of its ancestors."""
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _is_layout_element(element: Element) -> bool:
    """Check whether an element is a layout container: a non-prose tag or multi-block table cell."""
    return element.tag not in PROSE_TAGS or (
        element.tag == "td" and element.n_blocks > 1
    )


def _find_boilerplate_signals(page: Page) -> dict[Element, set[str]]:
    """Find each element's boilerplate signals. The main element and its ancestors are exempt."""
    main = next((element for element in page.elements if element.tag == "main"), None)
    main_ancestors = _get_self_and_ancestors(main)
    signals = defaultdict(set)
    for element in page.elements:
        if element.tag != "body" and element not in main_ancestors:
            words = map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", element.names)))
            signals[element] = {element.tag} & _BOILERPLATE_TAGS | {
                word
                for word in words
                if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word)
            }
    return signals


def _tree_distance(a: Element, b: Element) -> int:
    """Count the edges between two elements, stopping early once `_MAX_DISTANCE` is exceeded."""
    distance = 0
    while a is not b and distance <= _MAX_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
