"""Main texts of web pages, by templates that equivalence classes of tokens give away.

Pages of one host share a template. Its tokens (elements, told apart by where they stand, and texts
outside the article) occur equally often on each page, so tokens are grouped by their occurrence
vector: how often they stand on every page of the host. Large classes that most pages hold, nested by
their elements' places, are the template. What lies in its slots is the page's own; the slots of the
main element hold its text.
"""

import html
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelstream.llm.texts import kept

# A comment, a declaration, or a tag with its name and attributes; quoted ">" don't end a tag.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S)
_LABELS = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements whose content isn't markup; a title's is text, but not of the page's body.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that start and end a block of text. Others, such as b and a, stand inside a block.
_BLOCK = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav noscript ol optgroup option p pre search section
    select summary svg table tbody template tfoot thead tr ul button object video audio canvas""".split())
# An open element of these kinds ends where the next one of the set beside it starts.
_ENDED_BY = {"p": _BLOCK - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "option": {"option", "optgroup"}, "head": {"body"}}
# Lists that an implied end doesn't reach out of.
_SCOPE = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "nav", "body"}

_MAIN = {"article", "main"}
_MAIN_LABELS = {"articlebody", "main"}
_ASIDE = set("aside button dialog footer form head menu nav noscript object option search select svg template canvas audio video".split())
# Names that pages give to parts around the article.
_ASIDE_LABELS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion disqus footer header login masthead menu modal nav navbar navigation
    newsletter notice notices pagination pager popup related reply replies respond responses search share sharing sidebar signup social
    subscribe subscription widget""".split())

NEUTRAL, MAIN, ASIDE = 0, 1, 2


def host_of(url: Column) -> Column:
    """The host in a URL, lower-cased; empty without one."""
    host = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), host, 1))


def _role(name: str, labels: list, around: int) -> int:
    """What an element holds, from its name, its labels and the role of the element around it."""
    words = {w for label in labels for w in _WORD.findall(label)}
    if around == ASIDE or name in _ASIDE or (name not in ("body", "html") and words & _ASIDE_LABELS):
        return ASIDE
    if name == "header":  # an article's own header holds its title
        return around if around == MAIN else ASIDE
    return MAIN if name in _MAIN or words & _MAIN_LABELS else around


def page_blocks(page: str):
    """The blocks of text of a page as (places, role, text, linked characters), places being hashes of
    the open elements' paths, and the hashes of all its elements' paths."""
    # Open elements: name, hash of the path to them, role, and how many parts of each kind they have had.
    open_ = [("", 0, NEUTRAL, {})]
    parts, linked, in_link = [], 0, False
    blocks, elements, position = [], [], 0

    def close_block():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((tuple(o[1] for o in open_), open_[-1][2], text, linked))
        parts.clear()
        linked = 0

    def add(raw):
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    while position < len(page):
        found = _MARKUP.search(page, position)
        if found is None:
            add(page[position:])
            break
        add(page[position:found.start()])
        position = found.end()
        if not found.group(2):
            continue
        name, closing = found.group(2).lower(), bool(found.group(1))
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in ("td", "th"):
            parts.append(" ")
        elif name == "hr":
            close_block()
        elif name in _RAW and not closing:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif name in _BLOCK and name not in _VOID:
            close_block()
            if closing:
                for i in range(len(open_) - 1, 0, -1):
                    if open_[i][0] == name:
                        del open_[i:]
                        break
                continue
            for i in range(len(open_) - 1, 0, -1):
                if name in _ENDED_BY.get(open_[i][0], ()):
                    del open_[i:]
                    break
                if open_[i][0] in _SCOPE:
                    break
            labels = [next(filter(None, m[1:]), "").lower() for m in _LABELS.findall(found.group(3))] if "=" in found.group(3) else []
            kind, around = " ".join([name, *labels]), open_[-1]
            # Parts of a page are told apart by their order too; paragraphs and the like are not.
            order = around[3][kind] = around[3].get(kind, 0) + 1 if name in _SCOPE else 0
            path = xxh64_intdigest(f"{kind} {order}", seed=around[1])
            open_.append((name, path, _role(name, labels, around[2]), {}))
            elements.append(path)
    close_block()
    return blocks, elements


def _text_token(places, text: str) -> int:
    return xxh64_intdigest(text, seed=places[-1] ^ 1)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _token_parts(flush: int):
    """Per host and token: the pages that hold it, and the exclusive or of a hash for each page and
    count, which is equal for tokens with equal occurrence vectors."""
    def count(batches):
        task, row, seen = TaskContext.get().partitionId(), 0, {}

        def batch():
            hosts, tokens = zip(*seen) if seen else ((), ())
            vectors, pages = zip(*seen.values()) if seen else ((), ())
            return pa.RecordBatch.from_pydict({
                "host": pa.array(hosts, pa.string()), "token": pa.array(map(_signed, tokens), pa.int64()),
                "vector": pa.array(map(_signed, vectors), pa.int64()), "pages": pa.array(pages, pa.int64())})

        for rows in batches:
            for host, page in zip(rows.column("host").to_pylist(), rows.column("html")):
                row += 1
                blocks, elements = page_blocks(page.as_py() or "")
                # The page itself is token 0, which tells how many pages the host has.
                tokens = [0, *elements, *(_text_token(places, text) for places, role, text, _ in blocks if role == NEUTRAL)]
                counts = dict.fromkeys(tokens, 0)
                for t in tokens:
                    counts[t] += 1
                for t, n in counts.items():
                    vector, pages = seen.get((host, t), (0, 0))
                    seen[host, t] = vector ^ xxh64_intdigest(b"%d %d %d" % (task, row, n)), pages + 1
                if len(seen) > flush:
                    yield batch()
                    seen.clear()
        yield batch()
    return count


def host_templates(pages: DataFrame, flush: int = 200_000) -> DataFrame:
    """(host, pages, template): the tokens of each host's template, from the columns host and html.

    A class of tokens with the same occurrence vector belongs to it if it has two tokens or more and
    stands on at least half of the host's pages.
    """
    parts = pages.select("host", "html").mapInArrow(_token_parts(flush), "host string, token long, vector long, pages long")
    tokens = kept(parts.groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages")), "page-tokens")
    sizes = tokens.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    # At most twice as many tokens as an average page of the host has can stand on half of its pages.
    frequent = tokens.join(sizes, "host").where(2 * F.col("pages") >= F.col("host_pages"))
    classes = frequent.groupBy("host", "host_pages", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1)
    return classes.groupBy("host", F.col("host_pages").alias("pages")).agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(page: str, template, pages: int, least_pages: int = 3) -> str:
    """The text in the slots of a page that the template leaves for the article."""
    slots, sizes = [], {}
    for places, role, text, linked in page_blocks(page)[0]:
        # Texts of the template are left out if enough pages show them; inside the article, all text is the page's own.
        if role == ASIDE or (role == NEUTRAL and pages >= least_pages and _text_token(places, text) in template):
            continue
        slot = role, next((p for p in reversed(places) if p in template), 0)
        slots.append((slot, text))
        size = sizes.setdefault(slot, [0, 0])
        size[0] += len(text)
        size[1] += linked
    # Slots of main elements, if the page has any; else all that don't consist of links.
    article = {slot for slot in sizes if slot[0] == MAIN} or {s for s, (n, linked) in sizes.items() if 2 * linked <= n}
    return "\n\n".join(text for slot, text in slots if slot in article)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of every page, to the columns page_id and url.

    ``pages`` has the columns page_id, url and html. The main text is the article (elements such as
    article and main) without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments. Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. On a page without such an element it is all text
    that neither belongs to the host's template nor consists of links.

    A null or empty page gives an empty text. Pages without a host in their URL count as one host's.
    Repeated rows are pages of their own, an empty table gives no rows, and pages are read whole, however long.
    """
    def extract(batches):
        known = {}
        for batch in batches:
            texts = []
            for page, host, template, n in zip(*(batch.column(c) for c in ("html", "host", "template", "pages"))):
                host = host.as_py()
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = {t & (1 << 64) - 1 for t in template.as_py() or ()}
                texts.append(main_text(page.as_py() or "", known[host], n.as_py() or 0))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    rows = pages.select("page_id", "url", "html").withColumn("host", host_of(F.col("url")))
    kind = pages.schema["page_id"].dataType.simpleString()
    # Written templates have a known size: if they are few, Spark sends them to the pages, which then stay where
    # they are; else it moves pages to their host's template and splits hosts with very many.
    templates = kept(host_templates(rows), "page-templates")
    return rows.join(templates, "host", "left").mapInArrow(extract, f"page_id {kind}, url string, text string")
