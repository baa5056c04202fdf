"""Generate synthetic labelled pages in common layouts for users without their own training data.

Pages are assembled randomly from common markup patterns for each page component.
They use placeholder text because the model relies only on structure.
"""

import random
import string

# Common selectors for each page component: "tag" or "tag.name", where name is a class or ID.
ARTICLE_SELECTORS = (
    "article article article.post main div.article div.article-body div.content div.entry-content "
    "div.main div.main-content div.post div.post-body div.story div.text section.content div"
).split()
TITLE_SELECTORS = (
    "header header.article-header header.entry-header div.headline div.post-header div.title div"
).split()
BODY_SELECTORS = (
    "div div div.article-body div.body div.entry-content div.post-content div.text section"
).split()
WRAPPER_SELECTORS = (
    "div div.container div.content-area div.has-sidebar div.layout div.page div.row div.site "
    "div.site-content div.wrapper form main main main.site-main"
).split()
MENU_SELECTORS = (
    "nav nav div.breadcrumb div.breadcrumbs div.links div.menu div.nav div.navbar div.navigation "
    "div.pager div.pagination div.share div.social div.tags div.toolbar div"
).split()
HEADER_SELECTORS = (
    "header header div.banner div.head div.header div.masthead div.site-header div.top"
).split()
FOOTER_SELECTORS = (
    "footer footer footer div.bottom div.contentinfo div.copyright div.foot div.footer div.legal "
    "div.site-footer p.copyright"
).split()
SIDEBAR_SELECTORS = (
    "aside aside div.complementary div.popular div.rail div.recommended div.related div.side "
    "div.sidebar div.teaser div.trending div.widget section.related"
).split()
NOTICE_SELECTORS = (
    "dialog div.alert div.consent div.cookie div.cookie-banner div.cookies div.dialog "
    "div.disclaimer div.gdpr div.modal div.notice div.overlay div.paywall div.popup p.cookie "
    "p.disclaimer p.notice"
).split()
AD_SELECTORS = (
    "aside.ad div.ad div.ad div.ad-slot div.ads div.advert div.advertisement div.promo div.sponsor "
    "div.sponsored p.ad p.advert p.promo p.sponsored section.ads"
).split()
FORM_SELECTORS = (
    "form form form.search div.login div.newsletter div.signup div.subscribe".split()
)
THREAD_SELECTORS = (
    "div.comments div.discussion div.replies div.responses div.thread ol.comment-list "
    "section.comments"
).split()
COMMENT_SELECTORS = (
    "article.comment div.comment div.comment-body div.reply li.comment div".split()
)
# Templates for paragraphs that do not use the <p> tag.
NON_SEMANTIC_PARAGRAPH_TEMPLATES = [
    "<div>{}</div>",
    '<div class="paragraph">{}</div>',
    "<br>{}<br>",
]


def generate_synthetic_pages(count: int = 1500, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._draw = rng
        self._main_blocks: list[str] = []
        self._loose_shell = rng.choice(NON_SEMANTIC_PARAGRAPH_TEMPLATES)

    def page(self) -> tuple[str, str]:
        builders = [
            self._full_body,
            self._bare_body,
            self._table_body,
            self._body_without_article,
        ]
        body = self._draw.choices(builders, weights=[82, 10, 4, 4])[0]()
        template = self._draw.choice(["<html><body>{}</body></html>"] * 2 + ["{}"])
        return template.format(body), "\n".join(self._main_blocks)

    def _body_without_article(self) -> str:
        return self._some(
            0.5, self._notice, self._header, self._menu, self._advert, self._footer
        )

    def _table_body(self) -> str:
        rows = [[self._links()], [self._links(), self._article()], [self._blurb(15)]]
        cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"

    def _bare_body(self) -> str:
        template = self._draw.choice(
            ["{}", "<p>{}</p>", "<article><p>{}</p></article>"]
        )
        return template.format(self._content(self._draw.choice([2, 30])))

    def _full_body(self) -> str:
        before = self._some(0.45, self._notice, self._header, self._menu, self._advert)
        after = self._some(
            0.3, self._thread, self._sidebar, self._form, self._advert, self._menu
        )
        body = self._article()
        for _ in range(self._draw.choice([0, 0, 1, 1, 2, 3])):
            siblings = self._some(0.2, self._thread, self._sidebar, self._menu)
            body = self._element(
                WRAPPER_SELECTORS, self._some(0.15, self._sidebar) + body + siblings
            )
        body = before + body + after + self._some(0.8, self._footer)
        return (
            self._element(WRAPPER_SELECTORS, body)
            if self._draw.random() < 0.25
            else body
        )

    def _article(self) -> str:
        title = self._some(0.7, self._title)
        max_words = self._draw.choice([2, 10, 40, 120, 120])
        (build,) = self._draw.choices(
            [self._passage, self._section, self._loose_text], [3, 1, 1]
        )
        body = "".join(
            build(max_words)
            + self._some(0.05, self._advert, self._sidebar, self._form, self._notice)
            for _ in range(self._draw.choice([1, 1, 2, 3, 5, 9]) + (not title))
        )
        if self._draw.random() < 0.3:
            body = self._element(BODY_SELECTORS, body)
        article_html = (
            title + body + self._some(0.1, self._menu, self._footer, self._thread)
        )
        can_omit_wrapper = len(self._main_blocks) > 3 and "header" not in title
        if can_omit_wrapper and self._draw.random() < 0.1:
            return article_html
        return self._element(self._often_unnamed(ARTICLE_SELECTORS), article_html)

    def _title(self) -> str:
        heading = self._element(
            ["h1", "h1", "h1", "h1.entry-title", "h2"], self._content(12)
        )
        return (
            self._element(TITLE_SELECTORS, heading)
            if self._draw.random() < 0.3
            else heading
        )

    def _section(self, max_words: int) -> str:
        heading = self._some(0.7, lambda: self._element(["h2", "h3"], self._content(8)))
        passages = (self._passage(max_words) for _ in range(self._draw.randint(1, 5)))
        return self._element(
            ["section", "section", "div", "div.text"], heading + "".join(passages)
        )

    def _loose_text(self, max_words: int) -> str:
        return self._loose_shell.format(self._content(max_words))

    def _passage(self, max_words: int) -> str:
        def build_items(tag: str, max_item_words: int) -> str:
            return "".join(
                f"<{tag}>{self._content(max_item_words)}</{tag}>" for _ in range(3)
            )

        match self._draw.randrange(18):
            case 0:
                return self._element(["ul", "ol"], build_items("li", 15))
            case 1:
                head = f"<tr>{build_items('th', 2)}</tr>"
                body = f"<tr>{build_items('td', 4)}</tr>"
                template = self._draw.choice(
                    ["{}{}", "<thead>{}</thead><tbody>{}</tbody>"]
                )
                return f"<table>{template.format(head, body)}</table>"
            case 2:
                return self._element(
                    ["blockquote", "pre", "div"], self._content(max_words)
                )
            case 3:
                return self._element(["h2", "h2", "h3", "h4"], self._content(8))
            case 4:
                return self._element(
                    ["section", "div", "blockquote"], build_items("p", max_words)
                )
            case 5:
                return f"<figure><img><figcaption>{self._content(12)}</figcaption></figure>"
            case 6:
                text = self._words(max_words + 10)
                link = self._words(3)
                self._main_blocks.append(f"{text} {link}")
                return f'<p>{text} <a href="/">{link}</a></p>'
            case 7:
                return f"<dl><dt>{self._content(3)}</dt>{build_items('dd', 15)}</dl>"
        return f"<p>{self._content(max_words)}</p>"

    def _menu(self) -> str:
        return self._element(self._often_unnamed(MENU_SELECTORS), self._links())

    def _header(self) -> str:
        title = self._element(["div.logo", "h1", "p"], self._words(6))
        return self._element(HEADER_SELECTORS, title + self._some(0.5, self._menu))

    def _footer(self) -> str:
        return self._element(
            FOOTER_SELECTORS, self._blurb(40) + self._some(0.4, self._links)
        )

    def _sidebar(self) -> str:
        heading = self._element(["h2", "h3", "h4"], self._words(3))
        return self._element(
            SIDEBAR_SELECTORS, heading + self._some(0.6, self._links, self._blurb)
        )

    def _notice(self) -> str:
        return self._element(
            NOTICE_SELECTORS,
            self._blurb(40) + self._draw.choice(["", "<button></button>"]),
        )

    def _advert(self) -> str:
        return self._element(
            AD_SELECTORS, self._blurb(30) + self._some(0.2, self._links)
        )

    def _form(self) -> str:
        return self._element(FORM_SELECTORS, self._blurb(20) + "<input>")

    def _thread(self) -> str:
        comments = [
            self._element(COMMENT_SELECTORS, self._blurb(3) + self._blurb(90))
            for _ in range(self._draw.randint(1, 4))
        ]
        return self._element(
            THREAD_SELECTORS,
            self._element(["h2", "h3"], self._words(2)) + "".join(comments),
        )

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(3)}</a>' for _ in range(self._draw.randint(1, 5))
        ]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return self._draw.choice([f"<ul>{list_items}</ul>", " ".join(links)])

    def _blurb(self, max_words: int = 60) -> str:
        return self._draw.choice(["{}", "<p>{}</p>"]).format(self._words(max_words))

    def _content(self, max_words: int) -> str:
        self._main_blocks.append(self._words(max_words))
        return self._main_blocks[-1]

    def _words(self, max_words: int) -> str:
        word = "".join(self._draw.choices(string.ascii_lowercase, k=5))
        return " ".join([word] * self._draw.randint(1, max_words))

    def _element(self, selectors: list[str], inner_html: str) -> str:
        tag, _, class_name = self._draw.choice(selectors).partition(".")
        # A <p> element cannot contain block-level elements.
        tag = "div" if tag == "p" and "<" in inner_html else tag
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _often_unnamed(self, selectors: list[str]) -> list[str]:
        """Replace the selectors with a plain ``div`` 25% of the time.

        Many sites auto-generate class names, so the model must also learn from structure alone.
        """
        return selectors if self._draw.random() < 0.75 else ["div"]

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build() for build in builders if self._draw.random() < probability
        )
