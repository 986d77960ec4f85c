"""Rule-based generator of labelled synthetic pages, built from common web page components.

A labelled corpus only covers the layouts of its own sites and has no labels for ads embedded in
an article. These pages fill that gap. Their text is placeholder words, and ``data-main`` is 1 on
the article and 0 on boilerplate that is identifiable from its markup.
"""

import random

# Boilerplate kind -> (HTML tags, keywords that sites use in its class or id).
_BOILERPLATE = {
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    ),
    "links": ("nav aside", "related share sharing social tags toolbar"),
    "header": ("header", "banner header masthead"),
    "footer": ("footer", "contentinfo copyright footer"),
    "sidebar": ("aside", "complementary related sidebar widget"),
    "advert": (
        "aside",
        "ad ads adsense advert advertisement advertising adverts banner",
    ),
    "offer": ("aside", "newsletter promo sponsor sponsored subscribe"),
    "notice": ("dialog", "alert consent cookie cookies hidden modal notice popup"),
    "form": ("form", "login newsletter search subscribe"),
    "comments": ("section", "comment comments discussion disqus replies reply"),
}
_CONTAINER_CLASSES = (
    "area bar block box container inner list section slot wrap wrapper".split()
)
_WRAPPER_CLASSES = (
    "body column container content entry layout main page post story text wrap".split()
)
_CONTROL_TAGS = "audio button canvas object select svg video".split()
_INLINE = "a a a b code em i span strong".split()


class _SpecimenGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def page(self) -> str:
        """Generate an article surrounded by boilerplate. About 8% of pages have no article."""
        inner = self._article() if self._chance(0.92) else ""
        if self._chance(0.7):
            inner = self._wrapped(
                self._some("header menu", 0.2) + inner + self._after()
            )
        else:
            inner += self._after()
        if self._chance(0.5):
            inner = self._wrapped(
                self._some("sidebar", 0.3) + inner + self._some("sidebar", 0.6)
            )
        top = self._some("notice header menu advert form", 0.45)
        inner = top + inner + self._some("sidebar offer footer notice", 0.45)
        return f"<html><body>{self._wrapped(inner) if self._chance(0.3) else inner}</body></html>"

    def bare_page(self) -> str:
        """Generate a page that contains only main content."""
        text = self._pick([self._paragraph(), self._repeated("p", 150), self._text(40)])
        return _element(
            f"{self._pick(['body', 'div', 'main', 'section'])} data-main=1", text
        )

    def _after(self) -> str:
        return self._some("links advert comments comments form", 0.35)

    def _article(self) -> str:
        title_tag = self._pick(["h1"] * 7 + ["h2", "", ""])
        title = f"<{title_tag}>{self._words(12)}</{title_tag}>" if title_tag else ""
        if title and self._chance(0.25):
            tag = self._pick(
                ["header", 'header class="entry-header"', 'div class="post-header"']
            )
            title = _element(tag, title + self._paragraph() * self._chance(0.3))
        if self._chance(0.08):
            body = "<br>".join(self._text(90, 20) for _ in range(self._count(5)))
        else:
            blocks = [self._block() + self._insert() for _ in range(self._count(7) - 1)]
            body = self._paragraph() + self._insert() + "".join(blocks)
        if self._chance(0.35):
            body = _element(
                f'div class="{self._pick(_WRAPPER_CLASSES)}-{self._pick(_WRAPPER_CLASSES)}"',
                body,
            )
        tag = self._pick(["article", "article", "div", "section"])
        return _element(
            f"{tag} data-main=1{self._layout_class()}", title + self._insert() + body
        )

    def _block(self) -> str:
        heading = _element(self._pick(["h2", "h3", "h4", "h5", "h6"]), self._words(6))
        section_id = f"{self._furniture_word()}-{self._unheard_of()}"
        div_class = f"{self._pick([*_WRAPPER_CLASSES, self._unheard_of()])}-{self._pick(_CONTAINER_CLASSES)}"
        variants = [
            heading + self._paragraph(),
            f'<section id="{section_id}">{heading * self._chance(0.6)}{self._paragraph()}</section>',
            _element(self._pick(["div", "section", "blockquote"]), self._paragraph()),
            _element(f'p class="{self._unheard_of()}"', self._text(150)),
            _element(
                f'div class="{div_class}"',
                self._pick([self._paragraph(), self._text(40)]),
            ),
            _element(
                self._pick(["blockquote", "pre", "div", "address"]), self._text(40)
            ),
            _element(self._pick(["ul", "ol"]), self._repeated("li", 15)),
            f"<dl>{self._repeated('dt', 3)}{self._repeated('dd', 20)}</dl>",
            f"<figure><img><figcaption>{self._text(15)}</figcaption></figure>",
            f"<table><tr>{self._repeated('th', 2)}</tr><tr>{self._repeated('td', 6)}</tr></table>",
        ]
        return self._pick(variants) if self._chance(0.55) else self._paragraph()

    def _insert(self) -> str:
        if self._chance(0.06):
            hidden_tags = ["p hidden", "div hidden", 'span style="display:none"']
            return _element(
                f"{self._pick(_CONTROL_TAGS + hidden_tags)} data-main=0",
                self._words(20),
            )
        kinds = (
            "menu links advert advert offer notice form sidebar footer comments".split()
        )
        return self._furniture(self._pick(kinds)) if self._chance(0.2) else ""

    def _wrapped(self, inner: str) -> str:
        return _element(
            self._pick(["div", "div", "main", "form"]) + self._layout_class(), inner
        )

    def _layout_class(self) -> str:
        """Generate an optional class attribute for a wrapper element.

        It may include a boilerplate keyword, as wrappers are often named after adjacent boilerplate.
        """
        words = [
            self._pick(_WRAPPER_CLASSES),
            *[self._furniture_word()] * self._chance(0.5),
        ]
        self._random.shuffle(words)
        class_name = self._pick(["-".join(words)] * 2 + [self._unheard_of()])
        return f' class="{class_name}"' * self._chance(0.75)

    def _unheard_of(self) -> str:
        """Generate an out-of-vocabulary token, since most real class names are site-specific."""
        return "".join(self._random.choices("bcdfghjk", k=8))

    def _furniture_word(self) -> str:
        return self._pick(self._pick(list(_BOILERPLATE.values()))[1].split())

    def _some(self, kinds: str, probability: float) -> str:
        sampled = [kind for kind in kinds.split() if self._chance(probability)]
        return "".join(
            (self._unnamed if self._chance(0.1) else self._furniture)(k)
            for k in sampled
        )

    def _unnamed(self, kind: str) -> str:
        return _element("div", self._furniture_content(kind))

    def _furniture(self, kind: str) -> str:
        semantic_tag, name = (
            self._pick(options.split()) for options in _BOILERPLATE[kind]
        )
        content = self._furniture_content(kind)
        if kind != "comments" and self._chance(0.3):
            return _element(f"{semantic_tag} data-main=0", content)
        name = self._pick(
            [name, name, f"{name}-{self._pick(_CONTAINER_CLASSES)}", f"site-{name}"]
        )
        name += f" {self._unheard_of()}" * self._chance(0.4)
        tag = self._pick(
            ["div", "div", "section", semantic_tag if "<" in content else "p"]
        )
        if content.startswith("<ul>") and self._chance(0.5):
            tag = "ul"
            content = content.removeprefix("<ul>").removesuffix("</ul>")
        attribute = self._pick(["class", "class", "id"])
        return _element(f'{tag} {attribute}="{name}" data-main=0', content)

    def _furniture_content(self, kind: str) -> str:
        max_words = 3 if kind == "menu" else 9
        anchors = [_element("a", self._words(max_words)) for _ in range(self._count(5))]
        links = self._pick(
            [" | ".join(anchors), "<ul><li>" + "<li>".join(anchors) + "</ul>"]
        )
        heading = _element(
            self._pick(["h2", "h3", "h4"]), self._words(3)
        ) * self._chance(0.5)
        if kind in ("menu", "links"):
            return self._pick([links, heading + links, self._words(6)])
        if kind == "header":
            site_name = _element(self._pick(["h1", "h1", "a", "div"]), self._words(4))
            return site_name + self._pick(["", links, f"<p>{self._words(20)}</p>"])
        if kind == "form":
            fields = f"<label>{self._words(4)}</label><input><button>{self._words(2)}</button>"
            return self._pick(["", heading, self._paragraph()]) + fields
        if kind == "comments":
            tag = self._pick(["div", "article", "li", 'div class="comment"'])
            posts = (
                self._pick([self._paragraph(400), self._text(60)]) for _ in range(3)
            )
            thread = "".join(_element(tag, post) for post in posts)
            return heading + self._pick([self._paragraph(400), thread])
        return self._pick(
            [self._text(40), heading + self._paragraph(), heading + links]
        )

    def _repeated(self, tag: str, max_words: int) -> str:
        return "".join(
            _element(tag, self._text(max_words)) for _ in range(self._count(3))
        )

    def _paragraph(self, max_words: int = 150) -> str:
        return f"<p>{self._text(max_words)}</p>"

    def _text(self, max_words: int, min_words: int = 1) -> str:
        tag = self._pick(_INLINE) + f' class="{self._unheard_of()}"' * self._chance(0.2)
        inline_html = " " + _element(tag, self._words(4))
        return self._words(max_words, min_words) + inline_html * self._chance(0.25)

    def _words(self, max_words: int, min_words: int = 1) -> str:
        return " ".join("w" * max(min_words, round(max_words ** self._random.random())))

    def _count(self, max_count: int) -> int:
        return self._random.randint(1, max_count)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _element(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag.partition(' ')[0]}>"


def specimen(seed: int) -> str:
    """Generate a labelled synthetic page. The output is deterministic for a given seed."""
    return (
        _SpecimenGenerator(seed).page()
        if seed % 15
        else _SpecimenGenerator(seed).bare_page()
    )
