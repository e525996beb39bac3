"""Main text of web pages, from page templates deduced by equivalence classes of tokens.

Pages of one host are filled-in copies of a template. A token of the template, be it a tag at
its place in the tree or a text that is the same on every page, occurs as often on one page as
the others of its class do: all of them share one vector of occurrences over the host's pages.
The classes that many pages share make the template, the ones on some of the pages nested in the
one on all of them; what they leave open are its slots, and the article is what fills those.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelift.llm.url_filter import url_host
from carelift.session import cut_lineage

#: Comments, declarations, elements whose content is no text, tags, and text.
PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<skip>script|style|noscript|template|svg|math|iframe|object|textarea|select|head)\b[^>]*>(?:.*?</(?P=skip)\s*>)?"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that run on in the line of the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: An element that ends when one of these begins beside it.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
    "p": set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
}

#: Elements, and words in their class, id or role, that hold no part of an article.
OUTSIDE = frozenset("nav footer aside form button menu dialog".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements, and words in their class, id or role, that hold the article.
INSIDE = frozenset(["article", "main"])

#: A class is part of a template if at least this share of a host's different pages, and two of them, have it.
COMMON = 0.5

#: Inside a marked article, so many different pages have to share a class.
MARKED_PAGES = 3

#: A class with more than this share of its pages' text is no template with slots to fill, but what near copies of a page have in common.
COPIED = 0.8

#: Texts of templates, 8 bytes each, that are sent to every task at most; and groups of a host's pages beyond that.
SENT, SHARES = 1_000_000, 32


def _words(rest: str) -> list[str]:
    return [w for _, value in ATTRIBUTE.findall(rest) for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()) if w]


def read_blocks(html: str) -> list[tuple[str, bool, bool, str]]:
    """The page's text blocks in order: place in the tree, whether outside and inside the article, and text.

    References are decoded and white space within a block becomes one space. A page may lack
    end tags, or have some too many.
    """
    stack: list[tuple[str, str, bool, bool]] = []  # tag, place, outside, inside
    blocks: list[tuple[str, bool, bool, str]] = []
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((*(next((s for s in reversed(stack) if s[0] not in INLINE), ("", "", False, False))[1:]), text))

    for m in PARTS.finditer(html):
        if (text := m["text"]) is not None:
            held.append(text)
            continue
        if m["tag"] is None:
            if m["skip"]:
                held.append(" ")
            continue
        tag = m["tag"].lower()
        if tag not in INLINE:
            close_block()
        elif tag in ("br", "img"):
            held.append(" ")
        if m["end"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in EMPTY:
            for i in range(len(stack) - 1, -1, -1):
                if tag in ENDS_BEFORE.get(stack[i][0], ()):
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
            words = _words(m["rest"]) if m["rest"] else []
            _, place, outside, inside = stack[-1] if stack else ("", "", False, False)
            if tag in INSIDE and not inside:  # a frame around the article may be named after what else it holds
                outside = any(s[0] in OUTSIDE for s in stack)
            inside = inside or tag in INSIDE or "article" in words or "main" in words
            outside = outside or tag in OUTSIDE or tag == "header" and not inside or not OUTSIDE_WORDS.isdisjoint(words) and tag not in ("html", "body")
            stack.append((tag, f"{place}/{'.'.join((tag, *words))}", outside, inside))
    close_block()
    return blocks


def _own_blocks(blocks: list[tuple[str, bool, bool, str]]) -> list[tuple[str, bool, str]]:
    """Place, whether inside the article, and text of the blocks that can be part of it."""
    left = [(place, inside, text) for place, outside, inside, text in blocks if not outside]
    return [x for x in left if x[1]] or left


def _token(place: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{place}\n{text}") - (1 << 63)


def list_tokens(pages: DataFrame) -> DataFrame:
    """``host, content, size, tokens`` of each different page of a host that has text of its own.

    ``content`` is a hash of that text and its places, so copies of a page are one page, under
    whatever url and with whatever menus around. ``size`` is the text's length. Tokens are the
    page itself (0), the element around each text at its place, and the text at its place, each
    with its number ``n``, the ``chars`` of its text and whether it is ``inside`` a marked article.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64()), ("chars", pa.int64()), ("inside", pa.bool_())]))
        for batch in batches:
            hosts, contents, sizes, lists = [], [], [], []
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                own = _own_blocks(read_blocks(html or ""))
                if not own:
                    continue
                tokens = Counter([(0, 0, False)])
                for place, inside, text in own:
                    tokens[_token(place, ""), 0, inside] += 1
                    tokens[_token(place, text), len(text), inside] += 1
                hosts.append(host)
                contents.append(_token("", "\n".join(f"{place}\n{text}" for place, _, text in own)))
                sizes.append(sum(len(text) for _, _, text in own))
                lists.append([{"token": token, "n": n, "chars": n * chars, "inside": inside} for (token, chars, inside), n in tokens.items()])
            columns = [pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(sizes, pa.int64()), pa.array(lists, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "content", "size", "tokens"])

    rows = pages.select(url_host(F.col("url")).alias("host"), "html")
    read_pages = rows.mapInArrow(read, "host string, content long, size long, tokens array<struct<token: long, n: long, chars: long, inside: boolean>>")
    return read_pages.dropDuplicates(["host", "content"])


def count_tokens(pages: DataFrame) -> DataFrame:
    """``host, token, inside, pages, chars, size, vector`` of each token on the different pages of each host.

    ``chars`` is the length of the token's text on all pages, ``size`` that of all text of the
    pages that have it. ``vector`` stands for the token's occurrences on all pages: the exclusive
    or of a hash of each page with the token's number on it.
    """
    each = list_tokens(pages).select("host", "content", "size", F.explode("tokens").alias("x")).select("host", "content", "size", "x.*")
    return each.groupBy("host", "token", "inside").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("content", "n")).alias("vector"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, fixed``: the texts that belong to the host's template.

    The outermost class holds the tokens found once on every page. Other classes are nested in
    it if ``COMMON`` of the host's pages share them. Inside a marked article, a text on fewer
    than ``MARKED_PAGES`` pages stays, and so does one that forms a class alone, without an
    element or another text that comes and goes with it: articles may share a sentence.
    """
    tokens = cut_lineage(count_tokens(pages))
    whole = tokens.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    shared = tokens.where("pages > 1").join(whole, "host").where(F.col("pages") >= COMMON * F.col("all_pages"))
    text = F.when(F.col("chars") > 0, F.struct("token", "inside"))
    classes = shared.groupBy("host", "vector").agg(
        F.count(F.lit(1)).alias("n"), F.max("pages").alias("pages"), F.sum("chars").alias("chars"), F.max("size").alias("size"), F.collect_list(text).alias("texts"))
    sure = (F.col("n") > 1) & (F.col("pages") >= MARKED_PAGES)
    fixed = classes.where(F.col("chars") <= COPIED * F.col("size")).select("host", sure.alias("sure"), F.explode("texts").alias("x")).where("sure or not x.inside")
    return fixed.groupBy("host").agg(F.collect_set("x.token").alias("fixed"))


def fill_text(html: str, fixed: set[int]) -> str:
    """The text blocks that fill the template's slots on a page, one a line."""
    return "\n".join(text for place, _, text in _own_blocks(read_blocks(html)) if _token(place, text) not in fixed)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text``: each page's article without menus, adverts, forms, comments and the like.

    A page whose url is null or has no host shares a template with others of that kind. Null
    and empty pages, and those with no text of their own, have an empty text. Repeated rows
    are treated alike; other columns are left out.
    """

    @F.arrow_udf("string")
    def fill(html: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array([fill_text(page or "", set(texts or ())) for page, texts in zip(html.to_pylist(), fixed.to_pylist())], pa.string())

    rows = join_templates(pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")), cut_lineage(deduce_templates(pages)))
    return rows.select("page_id", "url", fill("html", "fixed").alias("text"))


def join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``fixed`` to the pages of each host.

    Up to ``SENT`` texts, the templates go to every task and no page is moved. Beyond that, every
    host's pages are dealt over ``SHARES`` groups, each with its own copy of the template.
    """
    if (templates.agg(F.sum(F.size("fixed"))).first()[0] or 0) <= SENT:
        return pages.join(F.broadcast(templates), "host", "left")
    share = F.pmod(F.xxhash64("html"), F.lit(SHARES)).cast("int")
    copies = templates.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return pages.withColumn("share", share).join(copies, ["host", "share"], "left").drop("share")
