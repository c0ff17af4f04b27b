"""Select a page's article content from the variable slots of its template."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from creaseline.llm.html_page import CONTAINERS, HEADINGS, Block, Element

# Content score weights for text inside <article> or <main>, text repeated across pages, and text inside records.
_MARKED_WEIGHT = 8.0
_ECHO_WEIGHT = 0.01
_RECORD_WEIGHT = 0.05


@dataclass(slots=True)
class RoleStats:
    """Statistics for a role, either on one page or aggregated over a host's pages.

    Roles with the same `vector` form an equivalence class. `prose`, `links` and `echo` are mean characters per page of
    non-link text, link text, and non-link text duplicated in the same role on other pages, respectively.
    """

    vector: int = 0
    most: int = 0
    prose: float = 0.0
    links: float = 0.0
    echo: float = 0.0


@dataclass(frozen=True)
class Template:
    """The role statistics and fixed-text tokens of a host's valid equivalence classes."""

    roles: dict[int, RoleStats]
    fixed_texts: frozenset[int]


def compute_role_stats(
    elements: list[Element], blocks: list[Block]
) -> dict[int, RoleStats]:
    """Compute statistics for each role on a page, in order of first occurrence."""
    stats = defaultdict(RoleStats)
    for element in elements:
        role_stats = stats[element.role]
        role_stats.vector = role_stats.most = role_stats.most + 1
    for block in blocks:
        role_stats = stats[block.element.role]
        role_stats.prose += block.prose_chars
        role_stats.links += block.link_chars
    return dict(stats)


def extract_article_blocks(
    elements: list[Element], blocks: list[Block], template: Template
) -> list[Block]:
    """Return the text blocks that make up the page's article.

    The main slot is the role with the most page-specific text, and its container delimits the article. Roles missing
    from the template fall back to this page's statistics. Blocks in the container are dropped if they are fixed
    template text, flagged as boilerplate, or in a secondary slot of records, links or text repeated across pages.
    """
    blocks = [block for block in blocks if not block.element.furniture]
    if not blocks:
        return []
    stats = {
        role: template.roles.get(role, fallback)
        for role, fallback in compute_role_stats(elements, blocks).items()
    }
    by_role = {element.role: element for element in elements}
    record_roles = _find_record_roles(by_role, stats)
    semantic_content = _select_subtrees(
        elements, lambda e: e.tag in ("article", "main")
    )

    def score_element(element: Element) -> float:
        role_stats = stats[element.role]
        score = (
            role_stats.prose
            - role_stats.echo
            + _ECHO_WEIGHT * (role_stats.echo + role_stats.links)
        )
        if element.role in record_roles:
            score *= _RECORD_WEIGHT
        return score * _MARKED_WEIGHT if element in semantic_content else score

    main = max((block.element for block in blocks), key=score_element)
    container = _find_common_container(
        [block.element for block in blocks if block.element.role == main.role],
        elements,
        stats,
    )
    subtree = _select_subtrees(elements, lambda e: e is container)
    main_path = {element.role for element in _self_and_ancestors(main)}
    side_content = _select_subtrees(
        elements, lambda e: e.tag in ("div", "section") and e.role not in main_path
    )
    # If even the main slot is mostly repeated, the host's pages are duplicates and repetition does not imply boilerplate.
    has_distinct_pages = stats[main.role].echo <= stats[main.role].prose / 2

    def is_article_block(block: Block) -> bool:
        element = block.element
        role_stats = stats[block.element.role]
        if has_distinct_pages and block.token in template.fixed_texts:
            return False
        if element.role in record_roles and main.role not in record_roles:
            return False
        if (
            element in side_content
            and has_distinct_pages
            and role_stats.echo > role_stats.prose / 2
        ):
            return False
        return role_stats.links <= role_stats.prose or (
            element in semantic_content and element not in side_content
        )

    start = next(i for i, block in enumerate(blocks) if block.element in subtree)
    headline = [
        block
        for block in blocks[max(start - 1, 0) : start]
        if block.element.tag == "h1"
    ]
    return list(
        filter(
            is_article_block,
            headline + [block for block in blocks if block.element in subtree],
        )
    )


def _self_and_ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _select_subtrees(
    elements: list[Element], is_root: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that satisfy `is_root` and all their descendants."""
    selected = set()
    for element in elements:
        if element.parent in selected or is_root(element):
            selected.add(element)
    return selected


def _find_common_container(
    targets: list[Element], elements: list[Element], stats: dict[int, RoleStats]
) -> Element:
    """Return the innermost container of all `targets`, preferring an enclosing <article> if there is one."""
    counts = dict.fromkeys(targets, 1)
    num_targets = len(counts)
    for element in reversed(elements):
        counts[element.parent] = counts.get(element.parent, 0) + counts.get(element, 0)
    # An element with a repeating role is a paragraph rather than the container, even if this page has only one.
    ancestors = _self_and_ancestors(
        targets[0].parent if stats[targets[0].role].most > 1 else targets[0]
    )
    containers = [
        element
        for element in ancestors
        if element.tag in CONTAINERS and counts[element] == num_targets
    ]
    return next(
        (element for element in containers if element.tag == "article"), containers[0]
    )


def _find_record_roles(
    by_role: dict[int, Element], stats: dict[int, RoleStats]
) -> set[int]:
    """Return the roles inside repeated multi-field records, such as comments with an author and a body."""
    field_counts = defaultdict(int)
    same_class_parents = set()
    for role, element in by_role.items():
        field_counts[role] += stats[role].prose + stats[role].links > 0
        if element.parent and element.tag not in HEADINGS:
            field_counts[element.parent.role] += 1
            if stats[role].vector == stats[element.parent.role].vector:
                same_class_parents.add(element.parent.role)
    record_roles = set()
    for role, element in by_role.items():
        is_record_root = (
            element.tag in ("article", "div", "li")
            and role in same_class_parents
            and field_counts[role] > 1
        )
        if stats[role].most > 1 and (
            is_record_root or element.parent.role in record_roles
        ):
            record_roles.add(role)
    return record_roles
