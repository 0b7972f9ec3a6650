"""A linear-chain conditional random field that tells a page's main text from the rest."""

from __future__ import annotations

import random

import numpy as np

from fleetlake.llm.html_blocks import Block, leaf_blocks

EPOCHS = 4
TRAINING_PAGES = 300


def features(block: Block) -> list[str]:
    """What the field sees of a block: its ancestors, their names, and the shape of its text."""
    text = block.text
    words = text.count(" ") + 1
    share = block.linked / len(text)
    return [
        "any",
        *{f"in {t}" for t in block.path},
        f"last {block.path[-1] if block.path else ''}",
        *{f"named {n}" for n in block.names},
        f"words {min(words.bit_length(), 6)}",
        f"links {0 if share < 0.1 else 1 if share < 0.6 else 2}",
        f"sentence {text[-1] in '.!?:;' and words > 3}",
        f"mark {text[0] in '©®™'}",
    ]


# Regions of made-up pages to learn from: tag, class names, and what stands inside.
ASIDE = [
    ("nav", ["", "menu", "navbar", "main-nav"], "links"),
    ("div", ["menu", "navigation", "breadcrumb", "breadcrumbs", "nav", "toc"], "links"),
    ("header", ["", "site-header", "top", "masthead"], "short"),
    ("div", ["header", "site-header", "topbar", "masthead"], "short"),
    ("footer", ["", "site-footer", "footer"], "legal"),
    ("div", ["footer", "copyright", "legal"], "legal"),
    ("aside", ["", "sidebar", "related", "widget"], "mixed"),
    ("div", ["sidebar", "related", "widget", "recommended", "newsletter", "share", "social", "tags"], "mixed"),
    ("div", ["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "sponsor"], "prose"),
    ("div", ["cookie", "cookie-notice", "notice", "consent", "gdpr", "popup", "modal", "alert"], "prose"),
    ("form", ["", "search", "login", "subscribe", "contact"], "form"),
    ("section", ["comments", "comment-list", "responses", "discussion"], "prose"),
    ("div", ["comments", "comment", "replies", "disqus"], "prose"),
    ("ul", ["comments", "comment-list"], "list"),
]
MAIN = [("article", ["", "post", "story", "entry"]), ("main", ["", "content", "main"]),
        ("div", ["content", "article", "post", "entry-content", "article-body", "story", "main"])]


def _sentence(rng: random.Random, most: int) -> str:
    words = ["".join(rng.choice("bdfghklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(1, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", "?"])


def _prose(rng: random.Random, most: int) -> str:
    return " ".join(_sentence(rng, 14) for _ in range(rng.randint(1, most)))


def _region(rng: random.Random, tag: str, names: list[str], kind: str) -> str:
    name = rng.choice(names)

    def link() -> str:
        return f'<a href="/{rng.random()}">{_sentence(rng, 3)}</a>'

    inside = {
        "links": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 8))) + "</ul>",
        "short": lambda: f"<h1>{_sentence(rng, 4)}</h1><p>{_sentence(rng, 8)}</p>" + link(),
        "legal": lambda: f"&copy; {_sentence(rng, 4)} &middot; {_sentence(rng, 8)}",
        "mixed": lambda: f"<h3>{_sentence(rng, 3)}</h3><p>{_prose(rng, 2)}</p><ul><li>{link()}</li><li>{link()}</li></ul>",
        "prose": lambda: "".join(f"<p>{_prose(rng, 3)}</p>" for _ in range(rng.randint(1, 3))) if rng.random() < 0.6 else _prose(rng, 3),
        "form": lambda: f"<label>{_sentence(rng, 3)}</label><input><p>{_sentence(rng, 9)}</p><button>{_sentence(rng, 2)}</button>",
        "list": lambda: "".join(f"<li><p>{_prose(rng, 3)}</p></li>" for _ in range(rng.randint(1, 4))),
    }[kind]()
    return f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{inside}</{tag}>'


def labelled_page(rng: random.Random) -> tuple[list[Block], list[int]]:
    """A made-up page's blocks, each labelled 1 for main text or 0.

    Main text carries a private mark while the page is read, so that the labels
    hold however the blocks turn out.
    """
    mark = "\ue000"

    def aside() -> str:
        return _region(rng, *rng.choice(ASIDE))

    tag, names = rng.choice(MAIN)
    name = rng.choice(names)
    body = [f"<{rng.choice(['h1', 'h2'])}>{mark}{_sentence(rng, 9)}</h1>" if rng.random() < 0.8 else ""]
    for _ in range(rng.randint(2, 12)):
        kind = rng.random()
        if kind < 0.7:
            body.append(f"<p>{mark}{_prose(rng, rng.choice([1, 1, 4, 9]))}</p>")
        elif kind < 0.78:
            body.append("<ul>" + "".join(f"<li>{mark}{_sentence(rng, 9)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.84:
            body.append(f"<p><b>{mark}{_prose(rng, 2)}<br><p>{mark}{_prose(rng, 3)}")
        elif kind < 0.9:
            body.append(f'<{rng.choice(["blockquote", "pre", "h2", "h3"])}>{mark}{_prose(rng, 2)}</{"blockquote"}>')
        else:
            body.append(aside())
    main = f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{"".join(body)}</{tag}>'
    before, after = ("".join(aside() for _ in range(rng.randint(0, 4))) for _ in range(2))
    page = f"<html><head><title>{_sentence(rng, 8)}</title></head><body>{before}{main}{after}</body></html>"
    blocks = leaf_blocks(page)
    labels = [int(mark in b.text) for b in blocks]
    for b in blocks:
        b.text = b.text.replace(mark, "") or "."
    return blocks, labels


class ChainField:
    """Weights of features and of neighbouring labels."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def emissions(self, blocks: list[Block]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in features(b)), none) for b in blocks])

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of all blocks together, by Viterbi's algorithm."""
        if not blocks:
            return []
        (m00, m01), (m10, m11) = self.moves.tolist()
        back = []
        a = b = 0.0
        for x, y in self.emissions(blocks).tolist():
            back.append((a + m00 < b + m10, a + m01 < b + m11))
            a, b = max(a + m00, b + m10) + x, max(a + m01, b + m11) + y
        label, out = int(b > a), []
        for step in reversed(back):
            out.append(label)
            label = int(step[label])
        return out[::-1]


def train(pages: list[tuple[list[Block], list[int]]], epochs: int = EPOCHS, rate: float = 0.2) -> ChainField:
    """Maximise the labels' likelihood page by page, with steps that shrink for frequent features."""
    field = ChainField({}, np.zeros((2, 2)))
    seen: dict[str, float] = {}
    for _ in range(epochs):
        for blocks, labels in pages:
            if not blocks:
                continue
            scores, n = field.emissions(blocks), len(blocks)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for i in range(1, n):
                ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + field.moves, axis=0)
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(field.moves + scores[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            pairs = ahead[:-1, :, None] + field.moves + (scores + behind)[1:, None, :] - total
            moved = np.zeros((2, 2))
            np.add.at(moved, (labels[:-1], labels[1:]), 1)
            field.moves = field.moves + 0.01 * (moved - np.exp(pairs).sum(axis=0))
            for block, e in zip(blocks, error):
                for f in features(block):
                    seen[f] = seen.get(f, 1.0) + float(e @ e)
                    field.weights[f] = field.weights.get(f, np.zeros(2)) + rate * e / np.sqrt(seen[f])
    return field


def trained_field(pages: int = TRAINING_PAGES, seed: int = 3) -> ChainField:
    rng = random.Random(seed)
    return train([labelled_page(rng) for _ in range(pages)])
