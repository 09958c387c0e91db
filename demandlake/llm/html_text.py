"""The main text of web pages, by two passes over their blocks.

The first pass labels each block of text by its length, its share of stop words and its share of linked
text, together with what the markup says of the part of the page it is in. Blocks too short to tell stay
open, as do long ones with few stop words, such as code and tables; the second pass labels them after their
decided neighbours. An ``article`` or ``main`` element speaks for the blocks inside and against those
outside, but does not decide alone.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from demandlake.llm.text import stored

#: Very frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he her his in is it its not of on or she that the their they this to was were which with you
    au aux avec ce dans de des du elle en est et il je la le les ne pas par pour que qui se son sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    al como con de del el en es la las lo los más no o para pero por que se su un una y""".split()
)
#: Languages, as pages declare them, that STOP_WORDS covers; for others stop words are learned from the pages.
COVERED = frozenset("en fr de es".split())
#: Learned stop words: at most so many per language, on at least this share of its pages, from so many pages on.
LEARNED_WORDS, LEARNED_SHARE, LEARNED_PAGES = 60, 1 / 3, 20
MAX_LINKED = 0.35
MIN_CHARS = 70
MIN_STOP_SHARE = 0.12
#: Least length of main text outside the element that a page marks as its main text.
MIN_OUTSIDE_CHARS = 200

#: Elements whose text is never shown, or is only a control.
_HIDDEN = frozenset("head script style noscript template iframe object svg annotation select textarea button option datalist canvas audio video".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
_CONTENT = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter mfrac mi mn mo mover mroot mrow ms mspace msqrt msub msubsup msup mtext munder munderover q rp rt ruby s samp semantics small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark page furniture, and those that mark the main text.
_FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu
    modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar widget complementary contentinfo search""".split()
)
#: Of these, the names of adverts, which may also stand inside a paragraph.
_ADVERT_NAMES = frozenset("ad ads advert advertisement advertising banner promo promoted sponsor sponsored".split())
#: What names such as "related-posts" list; "related-work" is a part of the text.
_LISTED_NAMES = frozenset("articles content items links news pages posts products stories topics videos".split())
#: First words of names such as "no-sidebar", which tell of the layout around an element's text.
_LAYOUT_NAMES = frozenset("has no not with without".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD_PARTS = re.compile(r"[A-Z]?[a-z]+")
_LANGUAGE = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", re.I)
#: Chinese, Japanese and Thai characters: written without spaces, each says about as much as three letters.
_UNSPACED = re.compile("[\u0e01-\u0e5b\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff]")


@dataclass
class Block:
    """A block's text with its linked characters and what the markup says: ``marked`` and ``named`` as page
    furniture by an element or by a name, ``content`` inside the main text, ``wrapped`` if that in turn is
    inside an element named as furniture. ``furniture`` is what the passes go by."""

    text: str
    linked: int
    marked: bool
    named: bool
    content: bool
    wrapped: bool
    heading: bool
    furniture: bool = False


def _is_named_furniture(tag: str, attributes: str) -> bool:
    """Whether an element's class, id or role says so; headings are named after what they say."""
    if tag in ("html", "body") or tag in _CONTENT or tag in _HEADINGS or not attributes:
        return False
    wanted = _ADVERT_NAMES if tag in _INLINE else _FURNITURE_NAMES
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).split():
        words = [w.lower() for w in _WORD_PARTS.findall(name)]
        if words[:1] == ["related"] and len(words) > 1 and _LISTED_NAMES.isdisjoint(words):
            continue
        if words and words[0] not in _LAYOUT_NAMES and not wanted.isdisjoint(words):
            return True
    return False


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of shown text in order, references decoded and white space evened out.

    A ``header`` inside the main text belongs to it. Unclosed elements end with the one around them; a
    missing end tag of a paragraph or list item does no harm, for the next one starts a new block.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    nothing = ("", False, False, False, False, False)
    open_tags: list[tuple[str, bool, bool, bool, bool, bool]] = []  # tag, hidden, marked, named, content, wrapped
    hidden = marked = named = content = wrapped = False
    links, linked = 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, marked, named, content, wrapped, any(t[0] in _HEADINGS for t in open_tags)))
        pieces.clear()
        linked = 0

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text and not hidden:
            pieces.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at = token.end() if token.end() > token.start() else token.start() + 1
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag == "a":
            links = 0 if token[1] else 1
        if token[1]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if tag not in _INLINE:
                close_block()
            if depth is not None:
                del open_tags[depth:]
                _, hidden, marked, named, content, wrapped = open_tags[-1] if open_tags else nothing
            continue
        if tag not in _INLINE:
            close_block()
        if tag in _VOID or token[3].endswith("/"):
            continue
        if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
            open_tags.pop()
            _, hidden, marked, named, content, wrapped = open_tags[-1] if open_tags else nothing
        advert = tag in _INLINE and _is_named_furniture(tag, token[3])
        hidden = hidden or tag in _HIDDEN or advert
        marked = marked or (tag in _BOILERPLATE and not (tag == "header" and content))
        if tag in _CONTENT and not content:
            content, wrapped, named = True, named, False
        elif not advert and not (tag == "header" and content):
            named = named or _is_named_furniture(tag, token[3])
        open_tags.append((tag, hidden, marked, named, content, wrapped))
        if tag in _RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            if not hidden:
                pieces.append(page[at : end.start() if end else len(page)])
            at = end.start() if end else len(page)
    close_block()
    return blocks


def _is_linked(block: Block) -> bool:
    return block.linked > MAX_LINKED * len(block.text)


def _size(text: str) -> int:
    return len(text) if text.isascii() else len(text) + 2 * len(_UNSPACED.findall(text))


def _words(text: str) -> list[str]:
    spaced = text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)
    return [w.strip(".,;:!?\"'()[]#*$%&«»„“”。，、") for w in spaced.lower().split()]


def page_language(page: str, blocks: list[Block]) -> str:
    """The language that the page declares, or else the script of its first running text ("CYRILLIC")."""
    declared = _LANGUAGE.search(page)
    if declared:
        return declared[1].lower()
    letter = next((c for b in blocks if not b.marked and _size(b.text) >= MIN_CHARS for c in b.text if c.isalpha()), "")
    return unicodedata.name(letter, "?").split()[0] if letter else ""


def _decide(block: Block, has_content: bool, stop_words: frozenset[str]) -> bool | None:
    """First pass: True for main text, False for page furniture, None where the block alone does not tell."""
    size = _size(block.text)
    if block.furniture:
        return False
    if _is_linked(block):
        return None if block.content and block.heading else False
    outside = has_content and not block.content
    if size < (MIN_OUTSIDE_CHARS if outside else MIN_CHARS):
        return False if outside else None
    words = _words(block.text)
    stops = sum(w in stop_words for w in words)
    if stops >= MIN_STOP_SHARE * len(words):
        return True
    return False if outside else None


def _neighbours(labels: list[bool | None]) -> list[list[int]]:
    """For each place, the closest labelled places before and after it, the one before first."""
    found: list[list[int]] = [[] for _ in labels]
    for places in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in places:
            if last is not None:
                found[i].append(last)
            last = i if labels[i] is not None else last
    return found


def _kept(blocks: list[Block], stop_words: frozenset[str]) -> list[bool]:
    """Both passes. Open blocks inside a marked main text are kept if a decided neighbour is, or if there is
    none; page furniture among them says nothing of its neighbours. Elsewhere, long open blocks are kept if a
    decided neighbour is, or if the page has no other main text; then short ones follow the closest block."""
    has_content = any(b.content and not b.furniture and not _is_linked(b) for b in blocks)
    labels = [_decide(b, has_content, stop_words) for b in blocks]
    links = [False, *map(_is_linked, blocks), False]
    for i, b in enumerate(blocks):
        if b.content and not b.furniture and links[i : i + 3] == [False, True, False]:
            labels[i] = None  # a single linked paragraph of a text is no list of links
    inside = [i for i, b in enumerate(blocks) if b.content and not b.furniture]
    near = _neighbours([labels[i] for i in inside])
    settled = {i: not n or any(labels[inside[k]] for k in n) for i, n in zip(inside, near) if labels[i] is None}
    near, alone = _neighbours(labels), not any(labels)
    for i, b in enumerate(blocks):
        if labels[i] is None and not b.content and _size(b.text) >= MIN_CHARS:
            settled[i] = alone or any(labels[k] for k in near[i])
    labels = [settled.get(i, label) for i, label in enumerate(labels)]
    near = _neighbours(labels)
    return [bool(label if label is not None else labels[min(n, key=lambda k: abs(k - i))] if n else True) for i, (label, n) in enumerate(zip(labels, near))]


def main_text(page: str | None, learned: Mapping[str, frozenset[str]] | None = None) -> str:
    """The main text's blocks in page order, one per line; empty if there is none or the page is NULL.

    ``learned`` has further stop words by :func:`page_language`. A page with no decided block at all has no
    main text to tell from the rest, and all its open blocks are kept. Names count less than elements: if the
    only ``article`` is inside an element named as furniture, the reading that finds more text holds, and
    names are left aside where they would leave a page with running text empty.
    """
    page = page or ""
    blocks = page_blocks(page)
    stop_words = STOP_WORDS | learned.get(page_language(page, blocks), frozenset()) if learned else STOP_WORDS

    def read() -> str:
        return "\n".join(b.text for b, keep in zip(blocks, _kept(blocks, stop_words)) if keep)

    for b in blocks:
        b.furniture = b.marked or b.named or b.wrapped
    text = read()
    if any(b.wrapped for b in blocks) and not any(b.content and not b.furniture for b in blocks):
        for b in blocks:
            b.furniture = b.marked or b.named
        text = max(text, read(), key=len)
    if not text and any(not b.marked and not _is_linked(b) and _size(b.text) >= MIN_CHARS for b in blocks):
        for b in blocks:
            b.furniture = b.marked
        text = read()
    return text


def learned_stop_words(pages: DataFrame) -> dict[str, frozenset[str]]:
    """By :func:`page_language`, the words that most pages in a language outside ``COVERED`` have in common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for value in batch.column("html"):
                page = value.as_py() or ""
                declared = _LANGUAGE.search(page)
                if declared and declared[1].lower() in COVERED:
                    continue
                blocks = page_blocks(page)
                running = [b.text for b in blocks if not b.marked and not _is_linked(b) and _size(b.text) >= MIN_CHARS]
                if running:
                    lang = page_language(page, blocks)
                    counts.update((lang, w) for w in {"", *(w for t in running for w in _words(t))})
                if len(counts) > 500_000:
                    yield flush()
                    counts.clear()
        yield flush()

    counts = pages.select("html").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "page-words")
    totals = counts.where((F.col("word") == "") & (F.col("n") >= LEARNED_PAGES)).select("lang", F.col("n").alias("pages"))
    common = counts.where("word <> ''").join(F.broadcast(totals), "lang").where(F.col("n") >= LEARNED_SHARE * F.col("pages"))
    found: dict[str, list[str]] = {}
    for row in sorted(common.collect(), key=lambda r: (-r.n / r.pages, r.word)):
        found.setdefault(row.lang, []).append(row.word)
    return {lang: frozenset(words[:LEARNED_WORDS]) for lang, words in found.items()}


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (:func:`main_text` of ``html``) and ``n_chars`` for every row of
    ``pages``, repeated rows included; other columns are left out."""
    learned = learned_stop_words(pages)

    @F.arrow_udf(StringType())
    def main_texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), learned) for p in html], pa.string())

    return pages.select("page_id", "url", main_texts("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
