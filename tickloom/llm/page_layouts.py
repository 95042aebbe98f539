"""Training data for the block labeller, from HTML landmarks and from synthetic layouts filled with corpus text."""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Sequence

from tickloom.llm.html_blocks import Element, Page

# Maps each page component to its semantic tags and commonly used class names.
_COMPONENT_MARKUP = {
    "wrapper": (
        "div main section",
        "page wrapper container layout row col site inner content main has-sidebar grid",
    ),
    "article": (
        "article article main",
        "article post entry story content main-content post-body text blog-post",
    ),
    "body": (
        "div section",
        "article-body entry-content post-content story-body text body prose section",
    ),
    "heading": ("header", "entry-header post-title article-head headline title"),
    "header": ("header", "header site-header masthead top-bar banner branding"),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs main-menu pagination pager toc",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom legal copyright colophon contentinfo foot",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail secondary complementary aside author-bio about",
    ),
    "links": (
        "aside nav footer",
        "related share social tags recommended more popular trending teaser",
    ),
    "notice": (
        "div dialog aside",
        "cookie cookies consent notice alert gdpr popup modal disclaimer paywall banner",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement sponsor sponsored promo ad-slot adsbygoogle",
    ),
    "form": ("form", "newsletter subscribe signup search login form respond"),
    "byline": ("div address footer", "byline meta author date dateline post-meta"),
    "comments": (
        "section div aside",
        "comments comment-list discussion responses replies thread feedback reviews",
    ),
    "comment": (
        "article div blockquote",
        "comment reply response comment-body user-comment message review",
    ),
}
# Class names that mention a component but are used on generic wrappers.
_MISLEADING_NAMES = "sidebar-left layout-sidebar content-sidebar-wrap header-fixed comments-open nav-open ads-enabled"
_BOILERPLATE_TAGS = frozenset(("nav", "aside", "footer"))
_PROSE_TAGS = frozenset(("p", "h1"))


def label_blocks_by_landmarks(page: Page) -> list[float]:
    """Label each block from the page's semantic tags: 1 for main text, 0 for boilerplate, NaN if undetermined.

    Unnamed paragraphs that are direct children of the article containing the headline are main text. If there is such
    an article, blocks outside every article are boilerplate.
    """
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    is_boilerplate: dict[Element | None, bool] = {None: False}
    for element in page.elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )
        is_boilerplate[element] = (
            is_boilerplate[element.parent] or element.tag in _BOILERPLATE_TAGS
        )
    main_articles = {
        enclosing_article[block.element]
        for block in page.blocks
        if block.element.box.tag == "h1"
    } - {None}

    def get_label(box: Element) -> float:
        if is_boilerplate[box] or main_articles and enclosing_article[box] is None:
            return 0.0
        return (
            1.0
            if box.parent in main_articles
            and box.tag in _PROSE_TAGS
            and len(box.names) == 1
            else math.nan
        )

    return [get_label(block.element.box) for block in page.blocks]


class SyntheticPage:
    """A random page built from spans of `words`, with its HTML `source` and the expected extraction in `main_text`.

    Pages vary in their components, in component order and nesting, and in whether components are identified by semantic
    tags, class names or structure alone. Some pages have no article, and some have only an article.
    """

    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self._words = words
        self._rng = rng
        self._main = []
        self._semantic, self._named = rng.choice(
            [(0.9, 0.9), (1, 0.2), (0, 1), (0.5, 0.6), (0, 0.5), (0, 0)]
        )
        self._paragraph_tag = rng.choices(["p", "div", "br"], [12, 2, 1])[0]
        self._paragraph_name = (
            self._name("paragraph text para block") if self._chance(0.2) else ""
        )
        self._paragraph_frame = (
            f"<div{self._name('block row text')}>{{}}</div>"
            if self._chance(0.06)
            else "{}"
        )
        self._typical_words = rng.choice([8, 20, 40, 40, 70, 120])

        self.source = (
            self._page_without_article() if self._chance(0.1) else self._page()
        )
        self.main_text = "\n\n".join(self._main)

    def _page_without_article(self) -> str:
        """Build a boilerplate-only page. It always uses class names, as unnamed prose alone could be an article."""
        self._named = 1
        builders = [
            self._menu,
            self._comments,
            self._header,
            self._footer,
            self._sidebar,
            self._notice,
            self._links,
        ]
        selected = self._rng.choices(
            [*builders, self._form],
            [3, 4, *[1] * 6],
            k=self._rng.choice([1, 1, 1, 2, 4]),
        )
        title = f"<title>{self._run(6)}</title>" * self._chance(0.5)
        return title + self._wrapped("".join(build() for build in selected))

    def _page(self) -> str:
        headline = self._kept(self._rng.randint(1, 14)) if self._chance(0.85) else ""
        title = self._rng.choice(
            [headline, f"{headline} | {self._run(2)}", self._run(6)]
        )
        if self._chance(0.04):
            return f"<title>{title}</title>{self._content(headline)}"
        columns = [
            self._content(headline),
            *self._some((0.55, self._sidebar), (0.15, self._sidebar)),
        ]
        if self._chance(0.3):
            columns.reverse()
        top = self._some(
            (0.3, self._notice),
            (0.7, self._header),
            (0.7, self._menu),
            (0.35, self._advert),
        )
        bottom = self._some(
            (0.2, self._links),
            (0.2, self._form),
            (0.85, self._footer),
            (0.2, self._notice),
        )
        if self._chance(0.1):
            body = self._table(
                [
                    *[[component] for component in top],
                    columns,
                    *[[component] for component in bottom],
                ]
            )
        else:
            body = self._wrapped(
                "".join([*top, self._wrapped("".join(columns)), *bottom])
            )
        return f"<title>{title}</title>" + (
            f"<form>{body}</form>" if self._chance(0.06) else body
        )

    def _table(self, rows: list[list[str]]) -> str:
        """Lay out components in table cells. The cell often replaces the component's outermost element."""
        cell = r"<td\2>\3</td>" if self._chance(0.6) else r"<td>\g<0></td>"
        lines = [
            "".join(
                re.sub(r"^<(\w+)([^>]*)>(.*)</\1>$", cell, component)
                for component in row
            )
            for row in rows
        ]
        return "<table>" + "".join(f"<tr>{line}</tr>" for line in lines) + "</table>"

    def _content(self, headline: str) -> str:
        templates = [
            "<h1>{}</h1>",
            "<h2>{}</h2>",
            '<div class="title">{}</div>',
            '<div class="headline">{}</div>',
        ]
        heading = self._rng.choices(templates, [20, 3, 1, 1])[0].format(headline)
        heading += "".join(self._some((0.25, self._byline), (0.08, self._links)))
        if self._chance(0.2):
            heading = self._part("heading", heading)
        sections = [self._section() for _ in range(self._rng.choice([1, 1, 1, 2, 3]))]
        if self._chance(0.4):
            wrapper = self._part("body", "{}")
            sections = [
                wrapper.format(section) + "".join(self._some((0.2, self._interruption)))
                for section in sections
            ]
        body = "".join(sections)
        after = self._some(
            (0.3, self._links),
            (0.12, self._interruption),
            (0.12, self._form),
            (0.12, self._teasers),
        )
        after += self._some(
            (0.15 * self._semantic, self._footer), (0.55, self._comments)
        )
        num_inside = self._rng.randint(0, len(after)) if self._chance(0.4) else 0
        before, heading = (heading, "") if self._chance(0.15) else ("", heading)
        article = self._part("article", heading, body, *after[:num_inside])
        lead = self._some(
            (0.15, self._menu), (0.06, self._notice), (0.08, self._advert)
        )
        return self._wrapped(
            "".join(
                [
                    *lead,
                    before,
                    article,
                    *self._some((0.08, self._advert)),
                    *after[num_inside:],
                ]
            )
        )

    def _section(self) -> str:
        builders = [
            self._paragraph,
            self._subheading,
            self._inset,
            self._interruption,
            self._links,
            self._form,
        ]
        weights = [40, *(weight * self._chance(0.5) for weight in (6, 8, 6, 2, 2))]
        selected = self._rng.choices(
            builders, weights, k=int(self._rng.expovariate(1 / 6))
        )
        return "".join(build() for build in [self._paragraph, *selected])

    def _paragraph(self) -> str:
        text = self._inline(
            self._kept(1 + int(self._rng.expovariate(1 / self._typical_words)))
        )
        tag = self._paragraph_tag
        if tag == "br":
            return f"{text}<br><br>"
        return self._paragraph_frame.format(
            f"<{tag}{self._paragraph_name}>{text}</{tag}>"
        )

    def _interruption(self) -> str:
        """Build in-article boilerplate, marked by a class name, tag or link to distinguish it from a paragraph."""
        if self._chance(self._named):
            _, class_names = _COMPONENT_MARKUP[
                self._rng.choice(["advert", "advert", "notice", "links", "form"])
            ]
            tag, inner = self._rng.choice(
                [("div", self._line(40)), ("p", self._run(12))]
            )
            return f'<{tag} class="{self._rng.choice(class_names.split())}">{inner}</{tag}>'
        if self._chance(self._semantic):
            return f"<aside>{self._line(50)}</aside>"
        return self._part("advert", f"<a>{self._run(self._rng.randint(2, 14))}</a>")

    def _subheading(self) -> str:
        tag = self._rng.choice(["h2", "h2", "h3", "h4"])
        return f"<{tag}>{self._kept(self._rng.randint(1, 9))}</{tag}>"

    def _inset(self) -> str:
        wrapper, item_template, max_items = self._rng.choice(
            [
                ("<ul>{}</ul>", "<li>{}</li>", 6),
                ("<ol>{}</ol>", "<li>{}", 6),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("{}", "<blockquote>{}</blockquote>", 1),
                ("{}", "<pre><code>{}</code></pre>", 1),
                ("<table><tbody><tr>{}</tbody></table>", "<td>{}</td>", 8),
                ("<table><tr>{}</table>", "<th>{}</th>", 4),
                ("<dl>{}</dl>", "<dd>{}</dd>", 3),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
            ]
        )
        longest = self._rng.choice([3, 15, 60])
        texts = [
            self._kept(self._rng.randint(1, longest))
            for _ in range(self._rng.randint(1, max_items))
        ]
        return wrapper.format(
            "".join(item_template.format(self._inline(text)) for text in texts)
        )

    def _header(self) -> str:
        brand_template = self._rng.choice(
            ["<a>{}</a>", "<h1><a>{}</a></h1>", "<div>{}</div>", "<h1>{}</h1>", "{}"]
        )
        extras = self._some(
            (0.3, lambda: self._line(10)), (0.5, self._menu), (0.2, self._form)
        )
        return self._part("header", brand_template.format(self._run(2)), *extras)

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _links(self) -> str:
        return self._part(
            "links",
            *self._some((0.6, self._caption)),
            self._link_list(self._rng.choice([1, 10])),
        )

    def _teasers(self) -> str:
        tag = "article" if self._chance(self._semantic) else "div"
        num_cards = self._rng.randint(2, 4)
        cards = [
            f"<{tag}><h3><a>{self._run(6)}</a></h3>{self._line(40)}</{tag}>"
            for _ in range(num_cards)
        ]
        return self._part("links", *self._some((0.6, self._caption)), *cards)

    def _sidebar(self) -> str:
        parts = (
            (0.6, self._caption),
            (0.6, lambda: self._line(70)),
            (0.25, lambda: self._line(50)),
            (0.7, self._links),
        )
        return self._part(
            "sidebar", *self._some(*parts, (0.25, self._advert), (0.15, self._form))
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            *self._some((0.5, self._menu), (0.3, lambda: self._line(50))),
            self._line(40),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._line(50),
            *self._some((0.5, self._button), (0.2, self._button)),
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._line(30) if self._chance(0.6) else f"<a>{self._run(9)}</a>"
        )

    def _byline(self) -> str:
        return self._part("byline", self._inline(self._run(self._rng.randint(2, 8))))

    def _form(self) -> str:
        field = self._rng.choice(
            ["<label>{}</label><input>", "<select><option>{0}<option>{0}</select>", ""]
        )
        inner = "".join(
            self._some((0.3, self._caption), (0.5, lambda: self._line(30)))
        ) + field.format(self._run(2))
        form = f"<form>{inner}{self._button() if self._chance(0.6) else self._line(60)}</form>"
        return self._part("form", form) if self._chance(0.5) else form

    def _comments(self) -> str:
        author = self._rng.choice(
            [
                "<div>{}</div>",
                "<b>{}</b> ",
                "<a>{}</a> ",
                "<h4>{}</h4>",
                "<p><b>{}</b></p>",
                "",
            ]
        )
        reply = self._rng.choice(["", "", f"<a>{self._run(1)}</a>"])
        tag = self._rng.choice(["p", "p", "div"])
        longest = self._rng.choice([20, 60, 140])
        wrapper = self._part("comment", "{}") if self._chance(0.85) else "{}"

        def build_comment() -> str:
            texts = [
                self._run(self._rng.randint(2, longest))
                for _ in range(self._rng.choice([1, 1, 1, 2]))
            ]
            body = "".join(f"<{tag}>{text}</{tag}>" for text in texts)
            return wrapper.format(author.format(self._run(2)) + body + reply)

        comments = [
            build_comment() for _ in range(1 + int(self._rng.expovariate(1 / 3)))
        ]
        if self._chance(0.2):
            comments = [
                "<ol>",
                *[f"<li>{comment}</li>" for comment in comments],
                "</ol>",
            ]
        return self._part(
            "comments",
            *self._some((0.7, self._caption)),
            *comments,
            *self._some((0.3, self._form)),
        )

    def _link_list(self, longest: int) -> str:
        wrapper, item = self._rng.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3
            + [("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        links = [
            f"<a>{self._run(self._rng.randint(1, longest))}</a>"
            for _ in range(self._rng.randint(2, 7))
        ]
        return wrapper.format("".join(map(item.format, links)))

    def _caption(self) -> str:
        tag = self._rng.choice(["h2", "h3", "h3", "h4", "div"])
        return f"<{tag}>{self._run(self._rng.randint(1, 3))}</{tag}>"

    def _button(self) -> str:
        return f"<button>{self._run(1)}</button>"

    def _line(self, longest: int) -> str:
        wrapper = self._rng.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"])
        return wrapper.format(self._inline(self._run(self._rng.randint(2, longest))))

    def _inline(self, text: str) -> str:
        words = text.split(" ")
        tag = self._rng.choice(["b", "strong", "em", "i", "span", "font", "small"])
        if len(words) > 3 and self._chance(0.25):
            start = self._rng.randrange(len(words))
            words[start : start + 3] = [
                "<a>" + " ".join(words[start : start + 3]) + "</a>"
            ]
        return (
            f"<{tag}>{' '.join(words)}</{tag}>"
            if self._chance(0.12)
            else " ".join(words)
        )

    def _wrapped(self, inner: str) -> str:
        if self._chance(0.04 * self._named):
            return f"<div{self._name(_MISLEADING_NAMES)}>{inner}</div>"
        return self._part("wrapper", inner) if self._chance(0.45) else inner

    def _part(self, component: str, *inner: str) -> str:
        tags, class_names = _COMPONENT_MARKUP[component]
        tag = self._rng.choice(tags.split()) if self._chance(self._semantic) else "div"
        if (
            component in ("advert", "byline", "notice")
            and "<" not in "".join(inner)
            and self._chance(0.3 * self._named)
        ):
            return f'<p class="{self._rng.choice(class_names.split())}">{"".join(inner)}</p>'
        return f"<{tag}{self._name(class_names)}>{''.join(inner)}</{tag}>"

    def _name(self, class_names: str) -> str:
        if self._chance(self._named):
            return f' class="{self._rng.choice(class_names.split())}"'
        return (
            f' class="{"".join(self._rng.choices("bcdfghjklmnpqrstvwxz", k=5))}"'
            if self._chance(0.7)
            else ""
        )

    def _kept(self, num_words: int) -> str:
        text = self._run(num_words)
        self._main.append(html.unescape(text))
        return text

    def _run(self, num_words: int) -> str:
        start = self._rng.randrange(len(self._words))
        text = " ".join(
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        )
        return html.escape(text + "." * self._chance(0.7 if num_words > 3 else 0.3))

    def _some(self, *builders: tuple) -> list[str]:
        return [build() for probability, build in builders if self._chance(probability)]

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
