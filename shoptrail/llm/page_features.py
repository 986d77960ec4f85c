"""Extract contextual features for each tag and text run in an HTML page.

This module does no classification. For example, a class name word is paired with its element's
structural role, so that model weights can distinguish a sidebar from a wrapper named after one.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from shoptrail.llm.markup import BLOCK_TAGS, Page, Token, attribute_values

SEMANTIC_TAGS = frozenset(
    "article aside dialog footer header main menu nav section".split()
)

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# These tags only group or style their content, so their names carry no signal.
_NEUTRAL_TAGS = frozenset(
    """a abbr b bdi big body cite code del dfn div em font html i ins kbd mark p q s samp small span
    strike strong sub sup time tt u var""".split()
)
_LANDMARKS = ("article", "main")
# Labels containing these words, such as ``has-sidebar``, do not identify the element itself.
_QUALIFIERS = frozenset({"has", "with", "no", "tag", "category"})

Features = frozenset[str]


class FeaturizedToken(NamedTuple):
    """A token with its text block index, word count and features (empty for blank tokens)."""

    token: Token
    block: int
    words: int
    features: Features


def _markup_features(name: str, attributes: str) -> tuple[str, ...]:
    """Extract an element's tag name, hidden flag, and the words in its class, id and role."""
    values = attribute_values(attributes)
    features = [] if name in _NEUTRAL_TAGS or name in _HEADINGS else [name]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        features.append("hidden")
    for attribute in (
        ("class", "id", "role") if name not in ("html", "body", "a") else ()
    ):
        for label in values.get(attribute, "").split():
            words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)]
            if not _QUALIFIERS.isdisjoint(words):
                continue
            # The id of a section or heading is often an anchor slug derived from its title.
            is_anchor = attribute == "id" and name in ("section", *_HEADINGS)
            features += [("#" if is_anchor else ".") + word for word in words[:-1]]
            features += [f".{word}" for word in words[-1:]]
    return tuple(features)


class _PageOutline:
    """The distribution of a page's words across its elements.

    ``body`` is the element that directly contains the most prose, and ``headline`` is its most
    likely heading. With no heading, it falls back to the first ``<article>``, then to ``body``.
    """

    def __init__(self, page: Page, word_counts: list[int]):
        self.elements = elements = page.elements
        self.words, self.linked, self.prose, body_scores = (
            [0] * len(elements) for _ in range(4)
        )
        containers = [0]
        for index, element in enumerate(elements[1:], 1):
            is_container = element.name in BLOCK_TAGS and element.name not in (
                "p",
                *_HEADINGS,
            )
            containers.append(index if is_container else containers[element.parent])
        for (_, _, index), count in zip(page.tokens, word_counts, strict=True):
            self.words[index] += count
            if elements[index].in_link:
                self.linked[index] += count
            elif count:
                in_paragraph = elements[index].block == "p"
                self.prose[index] += count * in_paragraph
                body_scores[containers[index]] += count * (1 + 2 * in_paragraph)
        for index in range(len(elements) - 1, 0, -1):
            for totals in (self.words, self.linked, self.prose):
                totals[elements[index].parent] += totals[index]

        self.body = body_scores.index(max(body_scores))
        self.headline = next(
            (i for i, e in enumerate(elements) if e.name == "article"), self.body
        )
        headings = [(e.name, i) for i, e in enumerate(elements) if e.name in _HEADINGS]
        if headings := [heading for heading in headings if self.words[heading[1]]]:
            top_level, first_index = min(headings)
            body_end = max(
                i for i, container in enumerate(containers) if container == self.body
            )
            titles = [
                i for name, i in headings if name == top_level == "h1" and i <= body_end
            ]
            self.headline = max(titles, default=first_index)
        self.around_headline = self._around(self.headline)
        self.around_body = self._around(self.body)

    def _around(self, index: int) -> dict[int, int]:
        """Map an element and its ancestors to distances, counting only levels that add words."""
        distances = {index: 0}
        while index:
            parent = self.elements[index].parent
            distances[parent] = distances[index] + (
                self.words[parent] > self.words[index]
            )
            index = parent
        return distances

    def part(self, index: int) -> str:
        """Return the element's structural role in the page."""
        if index in self.around_headline:
            return "whole" if index in self.around_body else "lead"
        if index in self.around_body and 5 * self.prose[index] > 4 * self.prose[0]:
            return "bulk"
        if 2 * self.linked[index] > self.words[index]:
            return "links"
        return "prose" if 2 * self.prose[index] > self.words[index] else "plain"

    def places(self) -> Iterator[tuple[str, Features]]:
        """Yield a position label and positional features for each element.

        The label is relative to the headline; the features also cover the body and landmarks.
        """
        landmarks = {}
        for target, ancestors in (
            ("body", self.around_body),
            ("headline", self.around_headline),
        ):
            for index in ancestors:
                if (name := self.elements[index].name) in _LANDMARKS:
                    landmarks[name] = index, f"{name} of the {target}"
        labels = dict(landmarks.values())
        states = []
        position_cache = {}
        for index, element in enumerate(self.elements):
            common_ancestor, in_body, enclosing = (
                states[element.parent] if index else (0, False, frozenset())
            )
            common_ancestor = (
                index if index in self.around_headline else common_ancestor
            )
            in_body |= index == self.body
            enclosing = enclosing | {index} if index in labels else enclosing
            states.append((common_ancestor, in_body, enclosing))
            zone = (
                "before"
                if index < self.headline
                else "next" if index < self.body else "after"
            )
            key = zone, *states[-1]
            if key not in position_cache:
                distance = min(self.around_headline[common_ancestor], 3)
                scope = (
                    "page" if self.words[common_ancestor] == self.words[0] else "part"
                )
                relations = [
                    f"{'in' if i in enclosing else 'outside'} {labels[i]}"
                    for i in labels
                ]
                distances = (
                    f"{prefix} {distance} {scope}"
                    for prefix in ("anywhere", zone, *relations)
                )
                features = frozenset({*relations, *distances, f"{zone} body={in_body}"})
                position_cache[key] = f"{zone} {distance} {scope}", features
            yield position_cache[key]


def element_features(page: Page) -> list[Features]:
    """Return each element's markup features, combined with its structural role."""
    outline = _PageOutline(page, [len(token.text.split()) for token in page.tokens])
    get_markup_features = cache(_markup_features)
    features = [frozenset()]
    for index, element in enumerate(page.elements[1:], 1):
        markup = get_markup_features(element.name, element.attributes)
        role = markup and outline.part(index)
        names = (feature for feature in markup if feature[0] not in ".#")
        features.append(
            frozenset([*names, *(f"{feature} as {role}" for feature in markup)])
        )
    return features


def featurize_tokens(page: Page, is_content: Sequence[bool]) -> list[FeaturizedToken]:
    """Compute features for every token in the page.

    Tags get their type (block or inline) and position. Text runs get their position and their
    block's tag name, length and link density. Positions are derived from the content elements.
    """
    word_counts = [len(token.text.split()) for token in page.tokens]
    content_counts = [
        count * is_content[t.element]
        for t, count in zip(page.tokens, word_counts, strict=True)
    ]
    outline = _PageOutline(page, content_counts)
    positions = list(outline.places())
    blocks, block_words, block_links = [], [0], [0]
    for token, count in zip(page.tokens, word_counts, strict=True):
        if token.tag in BLOCK_TAGS and block_words[-1]:
            block_words.append(0)
            block_links.append(0)
        blocks.append(len(block_words) - 1)
        block_words[-1] += count
        block_links[-1] += count * page.elements[token.element].in_link

    style = "among paragraphs" if outline.prose[0] else "without paragraphs"
    # Layout is a weaker signal on pages whose markup already identifies the boilerplate.
    naming = "unnamed" if all(is_content) else "named"
    featurized = []
    for token, block, count in zip(page.tokens, blocks, word_counts, strict=True):
        (position, context), features = positions[token.element], frozenset()
        if token.tag:
            features = context | {
                "block" if token.tag in BLOCK_TAGS else "inline",
                f"{naming} {position}",
            }
        elif count:
            name = page.elements[token.element].block
            num_words = block_words[block]
            length_bin = min(num_words.bit_length(), 7)
            link_bin = 3 * block_links[block] // num_words
            block_features = (
                f"<{name}>",
                f"<{name}> {style}",
                f"length {length_bin}",
                f"links {link_bin}",
            )
            features = context.union(
                block_features, (f"<{name}> {position}", f"{naming} {position}")
            )
        featurized.append(FeaturizedToken(token, block, count, features))
    return featurized
