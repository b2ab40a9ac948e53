"""Extract the article text of web pages with a conditional random field over their blocks.

A page is read as a chain of leaf blocks: runs of text without a block element's border
inside. Each block is scored by its ancestors' tags, class and id words and by its text, and
neighbours by how often article text follows article text. Viterbi decoding picks the
best labelling of the whole chain. The model is trained on labelled page layouts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.page_layouts import labelled_page
from ledgerwise.llm.tables import table

TRAINING_PAGES = 1500

_BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html ins label legend li main nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("hr br img input meta link wbr col area base embed source track".split())
#: Skipped up to their end tag; without one, HTML has the rest of the page in them. A head's
#: own elements are all here or void, so whatever else stands in a head belongs to the body.
_UNREAD = frozenset("script style noscript template iframe textarea title".split())
#: A drawing ends where one of these begins, or a block element around it ends. Inside the
#: elements of _EMBEDS they are part of the drawing.
_LEAVES_SVG = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split()
)
_EMBEDS = frozenset("foreignobject desc title".split())
#: These end an open element of the same kind.
_SELF_CLOSING = frozenset("p li td th tr dt dd option".split())
#: Quotes count right after an equals sign only. What they hold is no markup; a quote that never ends
#: counts as a letter.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+[^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _svg_end(page: str, at: int) -> int:
    """Where the drawing ends whose start tag ends at ``at``."""
    drawings, embeds = 1, 0
    for m in _TAG.finditer(page, at):
        tag = (m[2] or "").lower()
        if tag == "svg" or tag in _EMBEDS:
            step = -1 if m[1] else not m[3].endswith("/")
            if tag == "svg":
                drawings += step
            else:
                embeds = max(embeds + step, 0)
            if not drawings:
                return m.end()
        elif not embeds and tag in (_BLOCKS if m[1] else _LEAVES_SVG):
            return m.start()
    return len(page)


#: An element with at least this share of a page's text is a frame.
FRAME_SHARE = 0.9


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(ancestors with their class and id words, text, characters inside links) of each leaf
    block in page order. Unclosed elements end where HTML ends them or with their parent.

    Frames, marked with ``^``, are elements around (nearly) the whole page or around an ``article``
    or ``main`` element. Their words tell about the page's state or columns (``has-sidebar``), not
    about the text in them."""
    elements: list[str] = []  # every element's tag and words
    sizes: list[int] = []  # the characters in it
    frames: set[int] = set()
    found: list[tuple[tuple[int, ...], str, int]] = []
    path: list[int] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal parts, linked
        joined = " ".join("".join(parts).split())
        if joined:
            found.append((tuple(path), joined, linked))
            for e in path:
                sizes[e] += len(joined)
        parts, linked = [], 0

    while True:
        m = _TAG.search(page, at)
        text = page[at: m.start() if m else len(page)]
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) * in_link
        if m is None:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in _UNREAD and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "svg":
            if not closing and not m[3].endswith("/"):
                at = _svg_end(page, at)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            end_block()
            tags = [elements[e].split(" ", 1)[0] for e in path]
            same = next((i for i in range(len(path) - 1, -1, -1) if tags[i] == tag), None)
            if closing:
                if same is not None:
                    del path[same:]
            elif tag not in _VOID:
                if tag in _SELF_CLOSING and same is not None and not any(t in ("ul", "ol", "table", "dl") for t in tags[same + 1:]):
                    del path[same:]
                if tag in ("article", "main"):
                    frames.update(path)
                elif tag in ("html", "body"):
                    frames.add(len(elements))
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])) if m[3] else ""
                path.append(len(elements))
                elements.append(f"{tag} {names.lower()}" if names else tag)
                sizes.append(0)
    end_block()
    least = FRAME_SHARE * sum(len(text) for _, text, _ in found)
    steps = [f"^{e}" if i in frames or sizes[i] >= least else e for i, e in enumerate(elements)]
    return [(tuple(steps[e] for e in path), text, linked) for path, text, linked in found]


@lru_cache(maxsize=50_000)
def _path_features(path: tuple[str, ...]) -> tuple[str, ...]:
    found = {f"own:{path[-1].lstrip('^').split(' ', 1)[0]}" if path else "own:"}
    in_article = False
    for step in path:
        tag, _, names = step.lstrip("^").partition(" ")
        if tag in ("article", "main"):
            in_article = True
        elif step.startswith("^"):
            continue
        # An article's own header isn't the site's.
        found.add(f"inner:{tag}" if in_article and tag == "header" else f"in:{tag}")
        if not step.startswith("^"):
            found.update(f"name:{w}" for w in re.findall(r"[a-z]+", names))
    return tuple(sorted(found - {"in:div"}))


def _text_features(text: str, linked: int, links_follow: bool) -> tuple[str, ...]:
    n = text.count(" ") + 1
    short = n < 6 and text[-1] not in ".!?…"
    return (
        "words:" + ("1" if n < 2 else "few" if n < 6 else "some" if n < 25 else "many"),
        "linked:" + ("all" if linked >= 0.8 * len(text) else "part" if linked else "none"),
        "stop" if text[-1] in ".!?…" else "open",
        "copyright" if "©" in text else "bias",
        "heads links" if short and links_follow else "heads text",
    )


def _links_follow(chain: list[tuple[tuple[str, ...], str, int]]) -> list[bool]:
    """Whether the block after each one is all link."""
    return [linked >= 0.8 * len(text) for _, text, linked in chain[1:]] + [False]


class BlockModel:
    """Weights of the two labels' difference for each feature, and for each pair of
    neighbouring labels (0 rest, 1 article)."""

    def __init__(self, weights: dict[str, float], pairs: list[list[float]]):
        self.weights, self.pairs, self.by_path = weights, pairs, {}

    def score(self, path: tuple[str, ...], text: str, linked: int, links_follow: bool) -> float:
        known = self.by_path.get(path)
        if known is None:
            if len(self.by_path) > 50_000:
                self.by_path.clear()
            known = self.by_path[path] = sum(self.weights.get(f, 0.0) for f in _path_features(path))
        return known + sum(self.weights.get(f, 0.0) for f in _text_features(text, linked, links_follow))

    def labels(self, scores: list[float]) -> list[int]:
        """The most likely labels of a chain of blocks (Viterbi)."""
        (stay, start), (end, go) = self.pairs
        rest, article, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((rest + stay < article + end, rest + start < article + go))
            rest, article = max(rest + stay, article + end), max(rest + start, article + go) + score
        found = [int(article > rest)]
        for came in reversed(back):
            found.append(int(came[found[-1]]))
        return found[::-1]


def train(pages: int = TRAINING_PAGES, steps: int = 150) -> BlockModel:
    """Fit the field to ``pages`` labelled layouts by gradient ascent on the likelihood."""
    chains = []
    for seed in range(pages):
        parts = labelled_page(seed)
        # A mark in front of each part tells which label its blocks have.
        marked = "".join(re.sub(r">(?=[^<\s])", f">\x01{int(label)}", markup) for markup, label in parts)
        chain, found = [], blocks(marked)
        for (path, text, linked), follow in zip(found, _links_follow(found)):
            label = int(text[text.index("\x01") + 1])
            text = re.sub("\x01.", "", text)
            chain.append(((*_path_features(path), *_text_features(text, linked, follow)), label))
        chains.append(chain)
    index: dict[str, int] = {}
    longest = max(map(len, chains))
    truth = np.full((pages, longest), -1)
    cells, features = [], []
    for i, chain in enumerate(chains):
        for t, (names, label) in enumerate(chain):
            truth[i, t] = label
            for name in names:
                cells.append(i * longest + t)
                features.append(index.setdefault(name, len(index)))
    cells, features = np.array(cells), np.array(features)
    real = truth >= 0
    both = real[:, 1:]
    observed = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(index) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        pairs = theta[-4:].reshape(2, 2)
        unary = np.bincount(cells, theta[features], pages * longest).reshape(pages, longest)
        unary = np.stack([np.zeros_like(unary), unary], axis=2)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + pairs, axis=1)
        for t in range(longest - 2, -1, -1):
            step_back = np.logaddexp.reduce(pairs + (unary[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step_back, 0)
        total = ahead + behind
        chance = np.exp(total[..., 1] - np.logaddexp(total[..., 0], total[..., 1]))
        joint = ahead[:, :-1, :, None] + pairs + (unary + behind)[:, 1:, None, :]
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(2, 3), keepdims=True)) * both[..., None, None]
        miss = np.where(real, truth - chance, 0).ravel()
        slope = np.concatenate([np.bincount(features, miss[cells], len(index)), (observed - joint.sum((0, 1))).ravel()])
        slope = slope / pages - 1e-3 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return BlockModel({name: float(theta[i]) for name, i in index.items()}, theta[-4:].reshape(2, 2).tolist())


def article_text(page: str | None, model: BlockModel) -> str:
    """The article's blocks joined by empty lines; '' for null, empty and textless pages."""
    found = blocks(page or "")
    if not found:
        return ""
    labels = model.labels([model.score(*block, follow) for block, follow in zip(found, _links_follow(found))])
    return "\n\n".join(text for (_, text, _), label in zip(found, labels) if label)


def extract_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """page_id, url and text for every row of ``pages``; other columns are not read."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py(), model) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return extract_text(table(spark, data_dir, "pages"), train()).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
