"""Web pages composed at random, with their main text marked, to train a block labeller on.

Pages differ in structure, tags, class names and words, so that no single clue gives a block away.
"""

from __future__ import annotations

from random import Random

#: Put before every text that belongs to the article.
MARK = "\ue000"

#: Where parts of a page stand (tags | names in classes and ids) and what words they use.
PARTS = {
    "article": "article main div section td | content post article entry story body text main prose |",
    "header": "header div | header masthead banner logo branding top | welcome official site magazine daily",
    "menu": "nav div ul | nav menu navbar breadcrumb topbar navigation tabs | home about contact products services login account news archive next previous",
    "footer": "footer div | footer copyright bottom legal colophon info | copyright © all rights reserved privacy terms imprint powered by",
    "sidebar": "aside div section | sidebar related widget trending popular recommended aside side | related popular most read recommended latest posts tags categories",
    "notice": "div section dialog | cookie consent notice alert popup modal banner warning | we use cookies accept agree consent policy settings close notice",
    "advert": "div aside ins | ad ads advert advertisement sponsored promo sponsor | advertisement sponsored buy now offer sale shop discount free",
    "form": "form div | form subscribe signup search newsletter login | subscribe email name password send submit search sign up newsletter",
    "comments": "section div ol | comments comment replies discussion responses respond | comments reply says ago wrote like report thanks",
    "share": "div ul | share social sharing tools meta | share tweet print email follow us",
}
PARTS = {name: [words.split() for words in row.split("|")] for name, row in PARTS.items()}
LETTERS = ("aeiou|bcdfghlmnprstvw", "aeiouäöüé|bcdfghklmnprstzß", "aeiouáéíóúèêç|bcdfglmnñpqrstvz", "аеиоуыя|бвгдзклмнпрст")


class _Composer:
    def __init__(self, seed: int):
        self.random = Random(seed)
        vowels, consonants = self.random.choice(LETTERS).split("|")
        syllables = [self.random.choice(consonants) * self.random.randint(0, 1) + self.random.choice(vowels) + self.random.choice(consonants) * self.random.randint(0, 1) for _ in range(60)]
        self.words = ["".join(self.random.choices(syllables, k=self.random.randint(1, 4))) for _ in range(150)]
        self.noise = self.random.choice(["", "", "", "%%%", "***", " &amp;", " |"])

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def sentence(self, n: int, own: list[str] = ()) -> str:
        words = [self.random.choice(own if own and self.chance(0.4) else self.words) + (self.noise if self.chance(0.3) else "") + "," * self.chance(0.08) for _ in range(n)]
        return " ".join(words).capitalize() + self.random.choice([*"......?!", "", " |", ":"])

    def prose(self, own: list[str] = (), most: int = 8) -> str:
        if self.chance(0.03):
            return " ".join([self.random.choice(self.words)] * self.random.randint(2, 60))
        return " ".join(self.sentence(self.random.randint(1, 18), own) for _ in range(self.random.randint(1, most)))

    def within(self, part: str, content: str) -> str:
        """The content in an element of a kind that such parts of pages are in."""
        tags, names, _ = PARTS[part]
        tag = self.random.choice(tags)
        telling = tag in ("article", "main", "nav", "header", "footer", "aside", "form")
        label = "" if telling and self.chance(0.6) else f' {self.random.choice(["class", "id"])}="{self.random.choice(["", "", "site-", "page-", "x-"])}{self.random.choice(names)}"'
        if tag == "td":
            return f"<table><tr><td{label}>{content}</td></tr></table>"
        return f"<{tag}{label}>{content}</{tag}>"

    def links(self, own: list[str]) -> str:
        tag = self.random.choice(["li", "li", "span", "div"])
        items = "".join(f'<{tag}><a href="/{k}">{self.random.choice(own if self.chance(0.5) else self.words)}</a></{tag}> ' for k in range(self.random.randint(2, 9)))
        return f"<ul>{items}</ul>" if tag == "li" else items

    def aside(self, part: str) -> str:
        """A part of a page that is not the article."""
        own = PARTS[part][2]
        text = self.prose(own if self.chance(0.6) else (), 3)
        title = f"<h{self.random.randint(2, 4)}>{self.random.choice(own).capitalize()}</h3>" if self.chance(0.4) else ""
        if part in ("menu", "share"):
            content = self.links(own)
        elif part == "comments":
            replies = "".join(f"<{tag}><b>{self.random.choice(self.words)}</b><p>{self.prose(most=5)}</p>{'<a>Reply</a>' * self.chance(0.5)}</{tag}>" for tag in [self.random.choice(["li", "div", "article"])] for _ in range(self.random.randint(1, 8)))
            content = title + replies
        elif part == "form":
            content = f"{title}<label>{self.random.choice(own)}</label><input><button>{self.random.choice(own)}</button>{text * self.chance(0.3)}"
        elif part == "sidebar":
            content = title + (self.links(own) if self.chance(0.6) else f"<p>{text}</p>" * self.random.randint(1, 3))
        else:
            content = self.random.choice([text, f"<h1>{self.sentence(2)}</h1>", f"<p>{text}</p>", f'{title}<p>{text} <a href="#">{self.random.choice(own)}</a></p>'])
        return self.within(part, content)

    def article(self) -> str:
        heading = f"<h1>{MARK}{self.sentence(self.random.randint(1, 12))}</h1>"
        blocks = [f"<header>{heading}</header>" if self.chance(0.15) else heading] if self.chance(0.9) else []
        loose = self.chance(0.3)
        for _ in range(self.random.choice([1, 3, 6, 12, 25])):
            # articles, too, may speak of cookies, offers or rights
            text = MARK + self.prose(self.random.choice(list(PARTS.values()))[2] if self.chance(0.2) else ())
            kind = self.random.random()
            if kind < 0.72:
                blocks.append(f"<p><b>{text}<br>" if loose and self.chance(0.3) else f"<p>{text}" + "</p>" * (not loose))
            elif kind < 0.80:
                blocks.append(f"<h{self.random.randint(2, 4)}>{MARK}{self.sentence(self.random.randint(1, 7))}</h2>")
            elif kind < 0.86:
                blocks.append("<ul>" + "".join(f"<li>{MARK}{self.sentence(self.random.randint(1, 14))}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>")
            elif kind < 0.90:
                blocks.append(f'<p>{text} <a href="/x">{self.sentence(3)}</a> {self.sentence(6)}</p>')
            elif kind < 0.94:
                blocks.append(f"<{(tag := self.random.choice(['blockquote', 'pre', 'figcaption', 'div']))}>{text}</{tag}>")
            elif kind < 0.96:
                blocks.append("<table>" + "".join(f"<tr><td>{MARK}{self.random.choice(self.words)}</td><td>{MARK}{self.random.randint(1, 999)}</td></tr>" for _ in range(3)) + "</table>")
            else:
                blocks.append(self.aside(self.random.choice(["advert", "share", "sidebar", "form"])))
        return self.within("article", "".join(blocks) + (self.aside("share") if self.chance(0.15) else ""))

    def page(self) -> str:
        if self.chance(0.04):
            text = MARK + self.prose()
            return self.random.choice([text, f"<p>{text}</p>", f"<div>{text}</div>", f"<body>{text}<p>{MARK}{self.prose()}"])
        some = lambda *parts: [self.aside(p) for p in parts if self.chance(0.5)]
        before = some("notice", "header", "menu", "advert", "form", "sidebar")
        after = some("share", "comments", "sidebar", "advert", "form", "notice")
        self.random.shuffle(before)
        if self.chance(0.5):
            self.random.shuffle(after)
        body = "".join([*before, self.article(), *after, *some("menu", "footer", "footer")])
        for _ in range(self.random.randint(0, 3)):
            body = f'<div {self.random.choice(["class", "id"])}="{self.random.choice(["page", "container", "wrapper", "row", "layout", "main", "content"])}">{body}</div>'
        return f"<html><head><title>{self.sentence(5)}</title></head><body>{body}</body></html>"


def practice_page(seed: int) -> str:
    """A page whose article texts begin with `MARK`; the same for the same seed."""
    return _Composer(seed).page()
