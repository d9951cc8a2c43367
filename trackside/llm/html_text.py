"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A page is read into its leaf blocks in order. Each block is described by the tags and the class and id
words around it and by its text's shape; the field labels the whole sequence at once, so that a block's
neighbours count. It is trained on labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackside.llm.labelled_pages import labelled_pages

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub "
             "sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object textarea select".split())
# Whatever else starts in a head ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# A new one of these ends the open one of its group.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    around: frozenset[str]
    linked: float
    label: str | None = None


class _Blocks(HTMLParser):
    """Collects text between block tags, with the tags and hints open at that point."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str], str | None]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.hidden = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = frozenset().union(*(hints for _, hints, _ in self.open))
            label = next((x for _, _, x in reversed(self.open) if x is not None), None)
            self.blocks.append(Block(text, names, min(1.0, self.linked / len(text)), label))
        self.parts, self.linked = [], 0

    def finish(self) -> None:
        HTMLParser.close(self)
        self.flush()

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        for group in SIBLINGS:
            if tag in group and self.open and self.open[-1][0] in group:
                self.end(len(self.open) - 1)
        if self.open and self.open[-1][0] == "p" and tag not in HIDDEN:
            self.end(len(self.open) - 1)
        given = dict(attrs)
        hints = {f".{w.lower()}" for name in ("class", "id", "role") for w in HINT.findall(given.get(name) or "")}
        self.open.append((tag, frozenset({tag, *hints}), given.get("data-main")))
        self.hidden += tag in HIDDEN

    def end(self, at: int) -> None:
        self.flush()
        self.hidden -= sum(tag in HIDDEN for tag, _, _ in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            self.end(at)

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.leave_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order, character references decoded, white space collapsed."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.finish()
    return reader.blocks


def features(block: Block) -> list[str]:
    """What the field sees of a block."""
    n = len(block.text)
    return [*block.around, "always", f"length {min(n.bit_length(), 10)}", f"linked {round(block.linked * 2)}",
            f"ends {block.text[-1] in '.!?:;”»…'}", f"sign {'©' in block.text or '|' in block.text}"]


@dataclass
class BlockField:
    """Weights of each feature for the labels other and article, and of each step between labels."""
    columns: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling of a page (Viterbi)."""
        back, best = [], np.zeros(2)
        for i, block in enumerate(blocks):
            own = self.weights[[self.columns[f] for f in features(block) if f in self.columns]].sum(axis=0)
            if i:
                ways = best[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0)
            best = best + own
        path = [int(best.argmax())] if blocks else []
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return [bool(x) for x in reversed(path)]


def train_field(pages: Iterable[str], rounds: int = 150, rate: float = 0.15, penalty: float = 1e-4) -> BlockField:
    """Maximum likelihood by Adam steps; the gradients come from the forward-backward algorithm over all pages at once."""
    read = [b for b in ([x for x in page_blocks(p) if x.label is not None] for p in pages) if b]
    columns = {f: i for i, f in enumerate(sorted({f for page in read for b in page for f in features(b)}))}
    longest = max(map(len, read))
    x = np.zeros((longest, len(read), len(columns)), np.float32)
    y, real = np.zeros((longest, len(read)), int), np.zeros((longest, len(read)), bool)
    for p, page in enumerate(read):
        for t, block in enumerate(page):
            x[t, p, [columns[f] for f in features(block)]] = 1
            y[t, p], real[t, p] = block.label == "1", True
    both = (real[1:] & real[:-1])[..., None, None]
    truth = np.eye(2, dtype=np.float32)[y]
    pairs = truth[:-1, :, :, None] * truth[1:, :, None, :] * both
    w, steps = np.zeros((len(columns), 2), np.float32), np.zeros((2, 2))
    state = [[np.zeros_like(v), np.zeros_like(v)] for v in (w, steps)]
    flat = x[real]
    for turn in range(1, rounds + 1):
        own = np.zeros((longest, len(read), 2))
        own[real] = flat @ w
        ahead, behind = [own[0]], [np.zeros((len(read), 2))]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[-1][:, :, None] + steps, axis=1) + own[t]
            ahead.append(np.where(real[t][:, None], new, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            new = np.logaddexp.reduce(steps + (own[t] + behind[-1])[:, None, :], axis=2)
            behind.append(np.where(real[t][:, None], new, behind[-1]))
        ahead, behind = np.array(ahead), np.array(behind[::-1])
        total = np.logaddexp.reduce(ahead[-1], axis=1)[:, None]
        single = np.exp(ahead + behind - total[None])
        double = np.exp(ahead[:-1, :, :, None] + steps + (own[1:] + behind[1:])[:, :, None, :] - total[None, ..., None]) * both
        slopes = (flat.T @ (truth[real] - single[real]) / real.sum() - penalty * w, (pairs - double).sum((0, 1)) / real.sum())
        for value, slope, (mean, square) in zip((w, steps), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return BlockField(columns, w, steps)


@cache
def default_field() -> BlockField:
    """The field trained on :func:`labelled_pages`."""
    return train_field(labelled_pages())


def main_text(html: str | None, model: BlockField) -> str:
    """The article's blocks joined by empty lines; empty if there are none."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, keep in zip(blocks, model.decode(blocks)) if keep)


def extract_main_text(pages: DataFrame, model: BlockField | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from the whole html.

    A null or empty page, and one without article blocks, has an empty text. Repeated rows are extracted each.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_field())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), shared.value) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    narrow = pages.select("page_id", "url", "html")
    return narrow.mapInArrow(run, f"page_id {narrow.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
