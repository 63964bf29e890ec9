"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text at its block-level tags. A small linear
classifier rates how much each block looks like article text, from the elements
around it, their class names and its share of link text. The rating becomes the
capacity of an edge to one of two terminals; neighbouring blocks, and blocks in
the same element, are joined by edges that cost their capacity when their
labels differ. The minimum cut, found by maximum flow, is the labelling.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by a newline in page order. Defined results: null, empty
and purely decorative pages give an empty text. Elements that are never closed
end with the page; of those that hide their content only scripts, styles, titles
and text areas do, and any other hides nothing. Formulas keep their text, but not
their annotations, which repeat it in another notation and aren't displayed.
Other columns pass through; repeated rows count as they stand.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm import tables
from runlens.llm.tokens import pieces

#: Elements whose content is never text of the page, and is no markup either.
RAW = {x: re.compile(rf"</{x}\b[^>]*>", re.IGNORECASE) for x in ("script", "style", "title", "textarea")}
#: Other elements whose content is never text of the page.
HIDDEN = set("noscript template iframe svg select object canvas audio video annotation annotation-xml".split())
#: Elements in which a tag that ends with a slash is a whole element.
FOREIGN = {"svg", "math"}
#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
             "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
             "msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements that hold other blocks.
CONTAINERS = set("address article aside blockquote body center details dialog div dl fieldset figure footer form header html main menu nav ol section table ul".split())
#: Elements and class names of what surrounds an article.
BOILERPLATE_TAGS = set("aside button dialog footer form label menu nav".split())
BOILERPLATE_NAMES = set(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination paywall popup promo "
    "promotion related reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_TAGS = {"article", "main"}
ARTICLE_NAMES = set("article content entry main post story".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

NEIGHBOURS, SAME_ELEMENT = 0.3, 0.6  # capacities between blocks


def _names(attributes: str) -> set[str]:
    return {w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))} if attributes else set()


def _element_rating(tag: str, attributes: str, within: float) -> float:
    """Rating of an element's content, given that of the element around it."""
    names = _names(attributes) if tag not in ("html", "body") else set()
    if tag in BOILERPLATE_TAGS or tag == "header" and within <= 0:
        return within - 8
    if tag in ARTICLE_TAGS and not names & BOILERPLATE_NAMES:  # a wrapper's class name doesn't condemn the article in it
        return max(within, -4) + 4 if within > -8 else within
    if names & (BOILERPLATE_NAMES | ({"header"} if within <= 0 else set())):
        return min(within, 0) - 6
    return within + 1 if within == 0 and names & ARTICLE_NAMES else within


def _tags(page: str) -> list[tuple[int, int, str, str, str]]:
    """Begin, end, slash, name and attributes of all tags. A comment, and an
    element that hides its content, is one piece without a name."""
    out: list[tuple[int, int, str, str, str]] = []
    hidden: dict[str, list[int]] = {}  # places in ``out`` of start tags that wait for their end
    at, foreign = 0, 0
    while token := _TOKEN.search(page, at):
        begin, at = token.span()
        slash, tag, attributes = token[1] or "", (token[2] or "").lower(), token[3] or ""
        whole = attributes.endswith("/") and (foreign > 0 or tag in FOREIGN)
        if tag in FOREIGN and not whole:
            foreign = max(0, foreign + (-1 if slash else 1))
        if tag in RAW and not slash:
            if not whole:
                end = RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            tag = ""
        elif tag in HIDDEN:
            if not slash and not whole:
                hidden.setdefault(tag, []).append(len(out))
            elif slash and hidden.get(tag):
                first = hidden[tag].pop()
                begin = out[first][0]
                del out[first:]
                for name, places in hidden.items():
                    hidden[name] = [k for k in places if k < first]
            tag = ""
        out.append((begin, at, slash, tag, attributes))
    return out


def blocks(page: str) -> list[tuple[str, float, int]]:
    """Text, rating and enclosing element of every block that has text."""
    out: list[tuple[str, float, int]] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    parts: list[str] = []
    link, linked, elements, at, own = False, 0, 0, 0, ""

    def flush() -> None:
        nonlocal linked
        text = "".join(parts)
        if text and not text.isspace():
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                rating = stack[-1][1] + min(len(text), 200) / 50 - 4 * min(1.0, linked / len(text)) - 0.5
                out.append((text, rating - 8 * (own in BOILERPLATE_TAGS) + (own[:1] == "h" and stack[-1][1] > 0), stack[-1][2]))
        parts.clear()
        linked = 0

    for begin, end, slash, tag, attributes in _tags(page):
        if begin > at:
            parts.append(page[at:begin])
            linked += link * (begin - at)
        at = end
        if tag == "a":
            link = not slash
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        flush()
        link = False
        if tag not in CONTAINERS:
            own = "" if slash else tag
        elif not slash:
            elements += 1
            own = ""
            stack.append((tag, _element_rating(tag, attributes, stack[-1][1]), elements))
        elif any(x[0] == tag for x in stack):
            own = ""
            while stack.pop()[0] != tag:
                pass
    parts.append(page[at:])
    flush()
    return out


def minimum_cut(ratings: list[float], edges: dict[int, dict[int, float]]) -> list[bool]:
    """Labels that minimise the sum of the ratings they contradict and of the
    edges they cut. True: on the side of the positive ratings.

    A block with a positive rating is a source of flow, one with a negative
    rating takes flow up. Blocks from which no more flow gets away are settled."""
    left, side = list(ratings), [False] * len(ratings)
    for source in range(len(ratings)):
        while left[source] > 1e-9 and not side[source]:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                here = queue.popleft()
                for there, room in edges[here].items():
                    if room > 1e-9 and there not in came and not side[there]:
                        came[there] = here
                        if left[there] < -1e-9:
                            sink = there
                            break
                        queue.append(there)
            if sink is None:
                for k in came:
                    side[k] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(left[source], -left[sink], *(edges[b][a] for a, b in zip(path, path[1:])))
            left[source] -= flow
            left[sink] += flow
            for a, b in zip(path, path[1:]):
                edges[b][a] -= flow
                edges[a][b] += flow
    return side


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    edges: dict[int, dict[int, float]] = {k: {} for k in range(len(found))}
    last: dict[int, int] = {}
    for k, (_, _, element) in enumerate(found):
        for other, room in ((k - 1, NEIGHBOURS), (last.get(element, -1), SAME_ELEMENT)):
            if other >= 0:
                edges[k][other] = edges[other][k] = edges[k].get(other, 0) + room
        last[element] = k
    return "\n".join(text for (text, _, _), kept in zip(found, minimum_cut([x[1] for x in found], edges)) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        text = pa.array([main_text(page) for page in batch["html"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([*(c for n, c in zip(batch.schema.names, batch.columns) if n != "html"), text],
                                         [*(n for n in batch.schema.names if n != "html"), "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the page's main ``text`` in place of its ``html``."""
    pages = pages.drop("text")
    kept = [f for f in pages.schema.fields if f.name != "html"]
    return pages.mapInArrow(_extract, T.StructType([*kept, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = extract_text(tables.read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
