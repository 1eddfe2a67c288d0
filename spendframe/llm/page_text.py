"""Main text of web pages, with what a site's style tree shows to be decoration left out."""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.llm.common import broadcast_if_small, staged

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")
#: Elements whose content is never text of the page.
RAW = frozenset("script style template noscript textarea title iframe object svg math canvas button select datalist".split())
#: Elements nested deeper belong to the branch of the last one above.
DEEPEST = 256
#: Elements that begin a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements of text: without class, id or role they are no branch of their own in a site's tree.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th tbody thead tfoot pre blockquote caption figcaption summary center address".split())
#: Elements that HTML itself sets beside the text.
ASIDE = frozenset("nav footer aside head dialog menu".split())
#: Words in class, id or role that hint at it.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo"
    " promoted related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(["article", "main"])
#: Signs in class, id or role that would read as parts of a path.
PATH_SIGNS = re.compile(r"[/\[\]]")


def blocks(html: str | None) -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """(branch, text) of a page's blocks in order, and the child elements of each branch.

    branch is the path of elements with their class, id and role.
    """
    html = html or ""
    out: list[tuple[str, str]] = []
    children: dict[str, list[str]] = defaultdict(list)
    stack: list[tuple[str, str]] = [("", "")]
    text: list[str] = []

    def close() -> None:
        line = SPACES.sub(" ", entities.unescape("".join(text))).strip()
        if line:
            out.append((stack[-1][1], line))
        text.clear()

    at, last = 0, html.rfind(">") + 1  # no tag ends after the last >
    while m := TAG.search(html, at, last):
        text.append(html[at : m.start()])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(html)
            continue
        tag = m[2].lower()
        if m[1]:
            if any(s[0] == tag for s in stack):
                if tag in BLOCKS:
                    close()
                    while stack.pop()[0] != tag:
                        pass
            continue
        name = tag
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") and stack[-1][0] == tag or stack[-1][0] == "p":
                stack.pop()
            marks = " ".join(sorted(a or b or c for _, a, b, c in MARK.findall(m[3]))) if m[3] else ""
            name += f"[{PATH_SIGNS.sub('.', marks)}]" if marks else ""
            children[stack[-1][1]].append(name)
            up = stack[-1][1]
            stack.append((tag, f"{up}/{name}" if len(stack) < DEEPEST else up))
            continue
        children[stack[-1][1]].append(name)
    text.append(html[at:].partition("<!--")[0])
    close()
    return out, children


@lru_cache(1 << 14)
def branches(path: str) -> tuple[str, ...]:
    """The branches that a path lies in from the root on, itself included."""
    return tuple(path[: m.end()] for m in re.finditer(r"/[^/]*", path))


@lru_cache(1 << 14)
def element(branch: str) -> str:
    """Name of a branch's last element."""
    return branch.rpartition("/")[2].partition("[")[0]


@lru_cache(1 << 14)
def beside(branch: str) -> str:
    """Whether a branch's last element stands beside the text: "surely", "maybe" or not at all ("")."""
    up, _, last = branch.rpartition("/")
    tag, _, marks = last.partition("[")
    if tag in ASIDE:
        return "surely"
    if tag in ("html", "body"):
        return ""
    hint = tag == "form" or tag == "header" and "article" not in map(element, branches(up))
    return "maybe" if hint or not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", marks.lower())) else ""


@lru_cache(1 << 14)
def sections(path: str) -> tuple[str, ...]:
    """The branches of a path that a site's tree judges; none inside elements that are surely beside the text."""
    ups = branches(path)
    if any(beside(up) == "surely" for up in ups):
        return ()
    return tuple(up for up in ups if element(up) not in ("html", "body") and (up.endswith("]") or element(up) not in TEXT))


def article_branches(paths: Iterable[str]) -> frozenset[str]:
    """The page's main element, else its first article, with all that they lie in."""
    found = []
    for path in paths:
        ups = sections(path)
        for up in ups:
            if element(up) in MAIN:
                found.append((element(up) != "main", any(beside(b) for b in branches(up)), len(found), branches(up)))
    return frozenset(min(found)[3]) if found else frozenset()


def wrappers(found: list[tuple[str, str]]) -> set[str]:
    """Branches that divide into others and hold over half of the text that isn't surely beside it."""
    size, split, total = Counter(), set(), 0
    for path, text in found:
        if ups := sections(path):
            split.update(ups[:-1])
            for up in ups:
                size[up] += len(text)
        if not any(beside(up) == "surely" for up in branches(path)):
            total += len(text)
    return {up for up in split if 2 * size[up] > total}


def main_blocks(found: list[tuple[str, str]], dull: frozenset[str] = frozenset()) -> list[str]:
    """Texts of the blocks that make up the article; a branch that is left out goes with all it holds.

    Branches go that class, id or role mark as comments, adverts and the like,
    and those that a site's tree found dull. A branch that holds the article
    always stays.
    """
    paths = dict.fromkeys(path for path, _ in found)
    article = article_branches(paths)
    stay = article or wrappers(found)

    def left_out(b: str) -> bool:
        if b in article:
            return False
        return b in dull or beside(b) == "surely" or beside(b) == "maybe" and b not in stay

    own = {path for path in paths if not any(map(left_out, branches(path)))}
    inside = {path for path in own if not MAIN.isdisjoint(map(element, branches(path)))}
    return [text for path, text in found if path in (inside or own)]


def digest(lines: Iterable[str]) -> int:
    """64-bit hash of lines of text."""
    return int.from_bytes(hashlib.blake2b("\n".join(lines).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def host_of(url: Column) -> Column:
    """Lower-case host of a url; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))


def judged_branches(pages: DataFrame, least_pages: int = 8, importance: float = 0.3) -> DataFrame:
    """(host, dull): branches of each site that say much the same on all pages.

    The pages of a host are merged into a tree of branches. A branch's content
    importance is the entropy of its texts over the pages that have it, as a
    share of the most it could be: 0 if all say the same, 1 if all differ. Its
    presentation importance is the same for the order of its child elements,
    and weighs the more, the more such layouts there are. A branch is dull if
    its content, and content and presentation together, stay below
    `importance`. Pages with the same article count once, so an article that a
    site serves many times isn't taken for decoration. Branches on fewer than
    least_pages such pages are not judged, nor are those that hold the article
    and plain paragraphs, headings and cells.
    """
    names = ["host", "content", "branch", "text", "layout"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for host, page in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                found, children = blocks(page.as_py())
                article = article_branches(dict.fromkeys(path for path, _ in found))
                inside: dict[str, list[str]] = defaultdict(list)
                for path, text in found:
                    for up in sections(path):
                        if up not in article:
                            inside[up].append(text)
                content = digest(main_blocks(found)) if inside else 0
                rows += [(host, content, up, digest(texts), digest(children[up])) for up, texts in inside.items()]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            cols = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names)

    schema = "host string, content bigint, branch string, text bigint, layout bigint"
    seen = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(each, schema)
    seen = seen.groupBy("host", "branch", "content").agg(F.min("text").alias("text"), F.min("layout").alias("layout"))
    seen = seen.select("host", "branch", F.posexplode(F.array("text", "layout")).alias("side", "value"))
    seen = seen.groupBy("host", "branch", "side", "value").agg(F.count("*").alias("n"))

    def entropy(side: int) -> Column:
        spread = F.sum(F.when(F.col("side") == side, F.col("n") * F.log("n")).otherwise(0.0))
        n = F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0))
        return 1 - spread / (n * F.log(F.greatest(n, F.lit(2))))

    tree = seen.groupBy("host", "branch").agg(
        F.sum(F.when(F.col("side") == 0, F.col("n"))).alias("pages"),
        entropy(0).alias("content"),
        entropy(1).alias("presentation"),
        F.pow(F.lit(0.9), F.sum("side")).alias("rest"),
    )
    both = (1 - F.col("rest")) * F.col("presentation") + F.col("rest") * F.col("content")
    dull = F.greatest("content", both) < importance
    return tree.where(F.col("pages") >= least_pages).groupBy("host").agg(
        F.collect_list(F.when(dull, F.col("branch"))).alias("dull")
    )


def page_texts(pages: DataFrame, **options) -> DataFrame:
    """(page_id, url, text, n_chars) of every page: the article, one block a line.

    Scripts, styles, navigation, footers and asides are left out, so are
    adverts, notices, forms, comments and the like by the names of their
    classes, ids and roles, and what else the site's pages show to be
    decoration. A page without article or main element gives all that is left. Null
    and empty pages, and pages of such parts alone, have an empty text. A null
    url belongs to a site of its own.
    """
    judged = broadcast_if_small(staged(judged_branches(pages, **options)))
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(judged, "host", "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [
                "\n".join(main_blocks(blocks(page.as_py())[0], frozenset(dull.as_py() or ())))
                for page, dull in zip(*b.columns[2:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    out = rows.select("page_id", "url", "html", "dull").mapInArrow(each, f"page_id {kind}, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("bigint"))
