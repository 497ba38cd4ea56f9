"""Extract cues about an HTML element's role from its names and headings. The weight of each cue is learned."""

import re
from functools import lru_cache

Attributes = list[tuple[str, str | None]]

MAIN_CUES = frozenset({"article", "main"})

# Keywords found in tag names, classes, ids and roles, grouped by the cue they indicate.
_KEYWORDS_BY_CUE = {
    "article": "article entry post story",
    "main": "content main",
    "header": "header masthead",
    "footer": "contentinfo copyright footer legal",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "aside": "aside complementary recommended related share sharing side sidebar social tags widget",
    "advert": "ad ads advert banner promo sponsor",
    "notice": "alert consent cookie dialog gdpr hidden modal notice popup",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment discussion replies reply respond responses",
}
_CUE_BY_KEYWORD = {
    word: cue for cue, words in _KEYWORDS_BY_CUE.items() for word in words.split()
}
# Keywords that also match as the prefix of a longer word, as in "commentlist".
_CUE_STEM_PATTERN = re.compile(
    "ads(?=by|lot|pace)|advert|comment(?!ar|ator)|cookie|footer|newsletter|sidebar|sponsor"
)
# Leading words of names that describe an element's state or topic rather than its role, as in "has-comments".
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |no |reader |user )?(comments|replies|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|(\d+|one) (comments?|reply|responses?)( (on|to) [\"“].*)?|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)


def extract_element_cues(tag: str, attributes: Attributes) -> frozenset[str]:
    """Return the cues in an element's tag, classes, id, role and itemprop. Hidden elements get the ``notice`` cue."""
    cues = _extract_name_cues(tag)
    for name, value in attributes:
        if value and name in ("class", "id", "role", "itemprop"):
            cues = cues.union(*map(_extract_name_cues, value.split()))
    return cues | {"notice"} if is_hidden(attributes) else cues


def is_hidden(attributes: Attributes) -> bool:
    values_by_name = dict(attributes)
    return (
        "hidden" in values_by_name
        or _HIDDEN_STYLE_PATTERN.search(values_by_name.get("style") or "") is not None
    )


def is_comments_heading(heading: str) -> bool:
    return _COMMENTS_HEADING_PATTERN.fullmatch(heading) is not None


def drop_heading_anchor_id(attributes: Attributes, heading: str) -> Attributes:
    """Drop an id that is a slug of the heading, such as "side-effects", since it names a topic, not a page region."""
    heading_words = _words(heading)
    return [
        (name, value)
        for name, value in attributes
        if name != "id" or _words(value or "") != heading_words
    ]


@lru_cache(maxsize=4096)
def _extract_name_cues(name: str) -> frozenset[str]:
    words = _words(name)
    if _MODIFIER_WORDS.intersection(words[:1]):
        return frozenset()
    stems = (
        match[0] if (match := _CUE_STEM_PATTERN.match(word)) else word for word in words
    )
    return frozenset(_CUE_BY_KEYWORD[stem] for stem in stems if stem in _CUE_BY_KEYWORD)


def _words(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
