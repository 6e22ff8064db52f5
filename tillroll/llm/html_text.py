"""Main text of web pages, by the container that a host's pages agree on.

Every page names the container of its article, as a path of tags and classes with
numbers generalised: the innermost one that holds most of the prose, widened to what
else belongs to the article, such as a title and a lead beside nested sections. Pages of one host share templates, so
the path named most often on a host is where its articles are, and every page of
the host is extracted again from there. A page without that path uses its own.

Adverts, menus, notices and the like are told by tags, roles and names of any element
from sections to phrases, and hidden elements go with them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved

MOST = 0.6

# Elements that start a new block of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
# Blocks that hold other blocks and make up a path; the second set can hold an article.
CONTAINERS = set("""article aside blockquote body center details dialog div fieldset figure footer form head header html
    main menu nav ol section table td ul""".split())
ARTICLES = {"article", "body", "center", "div", "main", "section", "td"}
# Elements that never belong to an article.
JUNK_TAGS = {"aside", "dialog", "footer", "form", "head", "menu", "nav"}
# Elements without an end tag or text.
EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class and id names, and roles, of menus, adverts, comments and the like, wherever they stand in a name.
JUNK_NAMES = set("""ad ads adsense advert advertisement adverts breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    pager pagination popup promo promoted recommended sidebar signup sponsored subscribe toolbar widget widgets""".split())
# Words that mean the same only where they name the thing: social-share does, share-price is a price.
JUNK_THINGS = set("""alert banner copyright dialog notice notices notification promotion related replies reply respond
    search share sharing skip social sponsor""".split())
# Words that say how a thing is built, not what it is.
FORMS = set("""area article articles bar block body bottom box btn button buttons container content form group head header
    heading icon icons info inner item items label left line link links list main media message module more networks outer
    page panel post posts reading results right row section site stories story strip text this title tool tools top topics
    us wrap wrapper""".split())

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|noscript|template|textarea|title|svg|annotation|iframe|object|select|button|canvas|video|audio)\b.*?
    (?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>
  | <[!?][^>]*+>
  | <(?=/?[a-z])[^<>]*\Z
""", re.X | re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_junk(tag: str, attributes: dict[str, str], rest: str, in_article: bool) -> bool:
    if tag in JUNK_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body") or not rest:
        return False
    if "hidden" in attributes or re.search(r"(?:^|\s)hidden(?:\s|/|$)", ATTRIBUTE.sub(" ", rest)):
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style", "").lower()):
        return True
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role")).lower().split()
    # The class of an article often tells what surrounds it, as in has-comments, and that of a phrase what it is about.
    whole = tag in ("article", "main") or tag not in BLOCKS
    return any(_names_junk([n] if whole else re.split(r"[-_]+", n)) for n in names)


def _names_junk(words: list[str]) -> bool:
    things = [w for w in words if w not in FORMS and not w.isdigit()]
    return bool(things) and (things[-1] in JUNK_THINGS or not JUNK_NAMES.isdisjoint(things))


def _attributes(rest: str | None) -> dict[str, str]:
    return {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(rest)} if rest else {}


def _still_muted(muted: tuple[str, int, int], tag: str, end: bool, depth: int) -> tuple[str, int, int] | None:
    """What ``muted`` is after a tag: None where the tag ends the element."""
    name, level, inside = muted
    if depth != level:
        return muted
    if name == "p" and tag in BLOCKS and not end:
        return None
    if tag != name:
        return muted
    # A new item ends the last one, while phrases can hold others.
    if name in BLOCKS or end and not inside:
        return None
    return name, level, inside + (-1 if end else 1)


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters outside links) of the blocks of a page that may belong to an article."""
    out, stack, words, at = [], [("", "", False, False)], [], 0
    prose = links = 0
    # The junk element without a path of its own that the text is in: its tag, depth in the stack, and like ones inside.
    muted: tuple[str, int, int] | None = None
    code = False

    def close() -> None:
        nonlocal prose
        if words:
            text = " ".join("".join(words).split())
            if text and not stack[-1][2]:
                out.append((stack[-1][1], text, prose))
            words.clear()
        prose = 0

    for m in MARKUP.finditer(page):
        if m.start() > at and not muted:
            piece = page[at:m.start()]
            piece = html.unescape(piece) if "&" in piece else piece
            words.append(piece)
            prose += 0 if links else len(piece)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if muted:
            muted = _still_muted(muted, tag, bool(m["end"]), len(stack))
        if tag in ("code", "pre"):
            code = not m["end"]
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "br":
            words.append(" ")
        elif tag in BLOCKS:
            close()
            links = 0
            if tag in CONTAINERS and m["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth:
                    del stack[depth:]
                    muted = muted if muted and muted[1] <= len(stack) else None
                continue
        if tag not in CONTAINERS:
            # Words in code are often marked as comments and the like.
            if m["rest"] and not (muted or m["end"] or code or tag in EMPTY_TAGS) and _is_junk(
                    tag, _attributes(m["rest"]), m["rest"].lower(), True):
                muted = tag, len(stack), 0
        else:
            _, path, junk, in_article = stack[-1]
            attributes = _attributes(m["rest"])
            junk = junk or bool(muted) or _is_junk(tag, attributes, m["rest"].lower(), in_article)
            classes = "".join("." + c for c in sorted(re.sub(r"\d+", "0", attributes.get("class", "")).lower().split()))
            stack.append((tag, f"{path}/{tag}{classes}", junk, in_article or tag in ("article", "main")))
    if at < len(page) and not muted:
        words.append(html.unescape(page[at:]))
        prose += 0 if links else len(page) - at
    close()
    return out


def _below(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def article_path(blocks: list[tuple[str, str, int]]) -> str:
    """The path of the article: the innermost one with at least ``MOST`` of the prose, widened to the whole article.

    It is widened to the outermost article or main element around it. Without a main
    element it goes on to every parent that adds text, unless most of that is links.
    """
    held: dict[str, int] = defaultdict(int)
    for path, _, prose in blocks:
        while True:
            held[path] += prose
            if not path:
                break
            path = path.rpartition("/")[0]
    fine = [p for p, n in held.items() if n >= MOST * held[""] and re.split(r"[/.]", p.rpartition("/")[2])[0] in ARTICLES]
    best = max(fine, key=lambda p: (p.count("/"), held[p], p), default="")
    parts = best.split("/")
    tags = [p.partition(".")[0] for p in parts]
    marked = next((i for i, t in enumerate(tags) if t in ("article", "main")), None)
    end = len(parts) if marked is None else marked + 1
    best = "/".join(parts[:end])
    if "main" in tags[:end]:
        return best
    for n in range(end - 1, 1, -1):
        parent = "/".join(parts[:n])
        added = [(len(text), prose) for path, text, prose in blocks if _below(path, parent) and not _below(path, best)]
        if 2 * sum(prose for _, prose in added) < sum(size for size, _ in added):
            break
        if added:
            best = parent
    return best


def main_text(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """The text below ``path``, or below the page's own best path where it has none there."""
    for p in (path, article_path(blocks)):
        if p is not None and (found := [t for at, t, _ in blocks if _below(at, p)]):
            return "\n".join(found)
    return ""


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[^/?#]*:)?//([^/?#]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Returns page_id,
    url, text and n_chars, one row per row of ``pages``. Blocks of text are in page
    order, a line each, with white space inside them reduced to single spaces. Null,
    empty or textless pages give an empty text; pages without a host vote together.
    An empty table gives an empty result. Pages are worked on whole, a batch of them in
    memory at a time.
    """
    pages = pages.select("page_id", "url", host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [article_path(text_blocks(p)) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''")
    winners = (votes.groupBy("host", "path").count().groupBy("host")
               .agg(F.max_by("path", F.struct("count", "path")).alias("path")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_id, url, content, path = batch.columns
            texts = [main_text(text_blocks(c), p) for c, p in zip(content.to_pylist(), path.to_pylist())]
            yield pa.RecordBatch.from_arrays([page_id, url, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    # Written first, the table of winners has a known size, by which Spark chooses the join.
    joined = pages.join(saved(winners, "article-paths"), "host", "left").select("page_id", "url", "html", "path")
    kinds = dict(joined.dtypes)
    return joined.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
