"""Main text of web pages, by boosted trees over the blocks of a page.

Gradient-boosted trees score each block: is text of the article in it?  The
scores are then decoded over the tree of blocks: the chosen set has the highest
sum of scores among those in which every chosen block's parent is chosen too, so
no text is kept inside a part that is left out.

The trees are trained on pages that this module makes up, with known labels, in
many layouts; no page of the input is needed for that.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.page_trees import Block, block_features, read_page
from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks

#: Made-up pages for training, trees, and levels of each tree.
PAGES, TREES, LEVELS = 500, 40, 4


def made_up_page(chance: random.Random) -> str:
    """A page for training: meaningless words in a common layout, with labels."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(chance.choices("aeinorst", k=chance.randrange(1, 9)))
                        for _ in range(chance.randrange(low, high)))

    def part(label: str, tag: str, name: str, inner: str) -> str:
        return f'<{tag} data-label="{label}"{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{inner}</{tag}>'

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(chance.randrange(1, 9))) + "</ul>"

    def prose(most: int) -> str:
        return "".join(f"<p>{words(1, chance.choice([3, 12, 40, 150]))}</p>" for _ in range(chance.randrange(1, most)))

    def other() -> str:
        kind = chance.randrange(9)
        inner = chance.choice([words(2, 30), prose(3), links(), prose(2) + links()])
        tag, name = [
            (chance.choice(["nav", "div", "ul"]), chance.choice(["nav", "menu", "main-menu", "breadcrumbs"])),
            ("div", chance.choice(["ad", "ads", "advert", "banner", "promo", "sponsored"])),
            (chance.choice(["aside", "div"]), chance.choice(["sidebar", "widget", "related", "right-rail"])),
            ("div", chance.choice(["cookie-notice", "consent", "notice", "popup", "alert"])),
            (chance.choice(["section", "div", "ol"]), chance.choice(["comments", "comment-list", "replies"])),
            (chance.choice(["form", "div"]), chance.choice(["login-form", "search", "newsletter", "subscribe"])),
            (chance.choice(["footer", "div"]), chance.choice(["footer", "site-footer", "bottom"])),
            (chance.choice(["header", "div"]), chance.choice(["header", "site-header", "masthead"])),
            ("div", chance.choice(["share", "social", "tags", "pagination"]))][kind]
        if kind == 0:
            inner = links()
        elif kind == 4:
            inner = "".join(f'<div class="comment">{prose(4)}</div>' for _ in range(chance.randrange(1, 6)))
        return part("out", tag, name if tag == "div" or chance.random() < 0.5 else "", inner)

    inside = [f"<h1>{words(1, 12)}</h1>"] * (chance.random() < 0.9)
    for _ in range(chance.choice([1, 1, 2, 5])):
        inside.append(chance.choice([
            prose(8), prose(8), f"<h2>{words(1, 8)}</h2>{prose(4)}", words(1, 60), f"<p>{words(1, 90)}<br><p>{words(1, 9)}</p>",
            f"<ul><li>{words(1, 20)}</li><li>{words(1, 20)}</li></ul>", f"<blockquote>{words(3, 50)}</blockquote>",
            f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", f"<section>{prose(5)}</section>",
            f"<div>{prose(5)}</div>", other()]))
    tag = chance.choice(["article", "article", "main", "div", "div", "section"])
    name = chance.choice(["content", "post", "entry-content", "article-body", "main", "story text"])
    page = part("in", tag, name if tag in ("div", "section") or chance.random() < 0.3 else "", "".join(inside))
    for _ in range(chance.choice([0, 0, 1, 2])):  # wrappers, perhaps with something beside the article
        page = f"<div class='{chance.choice(['', 'wrap', 'container', 'row', 'page'])}'>" + "".join(
            [other() for _ in range(chance.randrange(2))] + [page] + [other() for _ in range(chance.randrange(2))]) + "</div>"
    return "<html><body>" + "".join(
        [other() for _ in range(chance.randrange(4))] + [page] + [other() for _ in range(chance.randrange(4))]) + "</body></html>"


def known_labels(blocks: list[Block]) -> list[bool]:
    """Labels of a made-up page's blocks: inside the article's text, or around it."""
    inside = [False] * len(blocks)
    for number, block in enumerate(blocks):
        inside[number] = block.label == "in" or (not block.label and number > 0 and inside[block.parent])
    for number in range(len(blocks) - 1, 0, -1):
        inside[blocks[number].parent] |= inside[number] and blocks[blocks[number].parent].label != "out"
    return inside


class BoostedTrees:
    """Gradient-boosted trees for yes or no, each level of a tree with 2 splits per node above."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, rate: float = 0.3):
        cuts = [(f, cut) for f in range(rows.shape[1])
                for cut in np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 18)[:-1]))]
        self.column, self.cut = np.array([f for f, _ in cuts]), np.array([cut for _, cut in cuts])
        above = (rows[:, self.column] > self.cut).astype(np.float64)
        score, self.trees = np.zeros(len(rows)), []
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            node, splits = np.zeros(len(rows), np.int64), np.zeros(2 ** LEVELS - 1, np.int64)
            for place in range(2 ** LEVELS - 1):
                here = node == place
                own = above[here]
                up, many = slope[here] @ own, bend[here] @ own
                all_up, all_many = slope[here].sum(), bend[here].sum()
                gain = up ** 2 / (many + 1) + (all_up - up) ** 2 / (all_many - many + 1)
                splits[place] = int(gain.argmax())
                node[here] = 2 * place + 1 + own[:, splits[place]].astype(np.int64)
            leaf = node - (2 ** LEVELS - 1)
            values = rate * np.bincount(leaf, slope, 2 ** LEVELS) / (np.bincount(leaf, bend, 2 ** LEVELS) + 1)
            score += values[leaf]
            self.trees.append((splits, values))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Logarithm of the odds for yes."""
        above, total = rows[:, self.column] > self.cut, np.zeros(len(rows))
        every = np.arange(len(rows))
        for splits, values in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(LEVELS):
                node = 2 * node + 1 + above[every, splits[node]]
            total += values[node - (2 ** LEVELS - 1)]
        return total


@lru_cache(maxsize=1)
def trained_trees(seed: int = 0) -> BoostedTrees:
    chance, rows, labels = random.Random(seed), [], []
    for _ in range(PAGES):
        blocks, _ = read_page(made_up_page(chance))
        rows += block_features(blocks)
        labels += known_labels(blocks)
    return BoostedTrees(np.array(rows), np.array(labels, np.float64))


def chosen_blocks(blocks: list[Block], scores: np.ndarray) -> list[bool]:
    """The set with the highest sum of scores that has the parent of each of its blocks."""
    best = scores.tolist()
    for number in range(len(blocks) - 1, 0, -1):
        best[blocks[number].parent] += max(0.0, best[number])
    chosen = [best[0] > 0]
    for number in range(1, len(blocks)):
        chosen.append(chosen[blocks[number].parent] and best[number] > 0)
    return chosen


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks, with two line feeds between them."""
    read = [read_page(page) for page in pages]
    rows = [block_features(blocks) for blocks, _ in read]
    scores = np.split(trees.score(np.array([row for page in rows for row in page])), np.cumsum(list(map(len, rows)))[:-1])
    out = []
    for (blocks, texts), own in zip(read, scores):
        chosen = chosen_blocks(blocks, own)
        out.append("\n\n".join(text for block, text in texts if chosen[block]))
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row's whole ``html``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url`` and ``text``.  Character references are decoded
    and white space inside a block becomes one space.  A page without an
    article, an empty one and null give an empty text.
    """
    trees = trained_trees()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            texts = main_texts([page or "" for page in batch["html"].to_pylist()], trees)
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_corpus(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
