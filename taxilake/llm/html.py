"""Main text of web pages, by merging the pages of a host into one style tree."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.llm.storage import Workspace
from taxilake.sources.tables import read

#: Branches below this importance are left out.
LEAST_IMPORTANCE = 0.25

#: Scripts, styles, text areas and titles run to their end tag or the end of the page. The other elements without text of
#: the page go only up to an end tag of their own; without one, or self-closed, only the tag goes. A tag that never ends runs to
#: the end of the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<unseen>noscript|template|iframe|select|svg(?![^>]*/>))(?=[\s/>])[^>]*>"""
    r"""[^<]*+(?:<(?!/?(?P=unseen)[\s/>])[^<]*+)*+</(?P=unseen)\s*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^>]*>"""
    r"""|<[a-z!?/][^>]*+\Z""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr".split())
CONTAINERS = frozenset("html body article main section div nav aside header footer form ul ol dl table tbody thead tfoot figure "
                       "address details fieldset dialog menu center".split())
BREAKS = frozenset({"br", "hr"})
SPACES = frozenset({"td", "th"})
MAIN = frozenset({"article", "main"})
NOISE = frozenset("nav aside footer form menu dialog button".split())
NOISE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                        "footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar social "
                        "sponsored subscribe widget".split())
#: Words that say where a part stands or how it is built. A name made of these and of noise words means noise.
LAYOUT = frozenset("area articles bar block body bottom box buttons container content float footer form gdpr google header icons inner item "
                   "left links list main mobile outer page post posts primary respond right row secondary section sharing side signup site "
                   "slot stories text thread toggle top trail unit user widgets wrap wrapper".split())
#: Elements that hold the article or its headings, which their names do not make noise.
UNNAMED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: The variant or number at the end of a name, as in menu--open or comment-17.
VARIANT = re.compile(r"--.*|-\d+$")


def digest(text: str) -> int:
    """A 63-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 1


def means_noise(names: str) -> bool:
    """Whether one of the names stands for noise, as sidebar-inner does and market-share does not."""
    for name in names.split():
        words = set(VARIANT.sub("", name.replace("__", "-").replace("_", "-")).split("-"))
        if words & NOISE_NAMES and words <= NOISE_NAMES | LAYOUT:
            return True
    return False


class Page:
    """The text blocks of a page, each with its branch of the style tree.

    ``blocks`` holds text, branch (a hash of the chain of styles from the top),
    whether markup marks it as noise, and whether it stands in an article: 0
    outside, 1 directly in it, 2 in a container of its own there. ``shapes`` holds,
    by branch of each container that the style tree judges, the styles of its children.
    """

    def __init__(self, html: str):
        self.blocks, self.shapes, self.text = [], {}, []
        self.stack, self.open = [("", 0, False, 0)], Counter()
        #: Where main titles stand (in an article or not), and whether the page names its main part.
        self.titles, self.named = set(), False
        at = 0
        for match in MARKUP.finditer(html):
            if match.start() > at:
                self.text.append(unescape(html[at:match.start()]))
            at = match.end()
            tag = (match["tag"] or "").lower()
            if tag in BREAKS:
                self._flush()
            elif tag in SPACES:
                self.text.append(" ")
            elif tag in TEXT_BLOCKS or tag in CONTAINERS:
                self._flush()
                self._close(tag) if match["end"] else self._open(tag, match["rest"])
        self.text.append(unescape(html[at:]))
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            tag, branch, noise, main = self.stack[-1]
            self.blocks.append((text, branch, noise, main))
            if tag == "h1" and not noise:
                self.titles.add(main > 0)

    def _open(self, tag: str, rest: str) -> None:
        # A text block ends where the next block starts; list items and cells nest through their lists.
        while self.stack[-1][0] in TEXT_BLOCKS and (tag in TEXT_BLOCKS or self.stack[-1][0] != "li"):
            self.open[self.stack.pop()[0]] -= 1
        names = " ".join(filter(None, (x for m in NAMES.findall(rest) for x in m))).lower()
        _, parent, noise, main = self.stack[-1]
        style = f"{tag}.{names}" if names else tag
        if parent and not noise and main != 1:
            self.shapes.setdefault(parent, []).append(style)
        # No menu or sidebar can hold the main element, so a name around it describes the layout.
        noise = (noise and tag != "main") or tag in NOISE or (tag == "header" and not main) or (tag not in UNNAMED and means_noise(names))
        main = 1 if tag in MAIN and not main else 2 if main and tag in CONTAINERS else main
        self.named |= tag == "main"
        self.open[tag] += 1
        self.stack.append((tag, digest(f"{parent}>{style}"), noise, main))

    def _close(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                self.open.subtract(tag for tag, *_ in self.stack[depth:])
                del self.stack[depth:]
                return
            if tag in TEXT_BLOCKS and self.stack[depth][0] in CONTAINERS:
                return

    def content(self) -> str:
        """What tells the page from others: the text of its articles, or all text if it has none."""
        said = [(text, main) for text, _, noise, main in self.blocks if not noise]
        return "\n".join([text for text, main in said if main] or [text for text, _ in said])

    def main_text(self, unimportant: frozenset[int]) -> str:
        """The blocks of the story that are neither noise nor in an unimportant branch.

        The story stands either in the page's articles or outside them, where articles
        are cards that lead elsewhere: the side with more such text has it, or if both
        have as much, the one with the main title. A ``main`` element settles it.
        """
        sides = {False: [], True: []}
        for text, branch, noise, main in self.blocks:
            if not noise and (main == 1 or branch not in unimportant):
                sides[main > 0].append(text)

        def weight(side: bool) -> tuple[bool, int, bool]:
            return side and self.named and bool(sides[True]), sum(map(len, sides[side])), side in self.titles
        return "\n".join(sides[weight(True) >= weight(False)])


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, what each branch looks like (styles below it) and says (texts in it), with the page's content.

    A row without branch stands for the page itself. Branches that markup settles are left out.
    """
    for batch in batches:
        hosts, rows = [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = Page(html or "")
            content = digest(page.content())
            seen = {(branch, digest("|".join(styles)), content) for branch, styles in page.shapes.items()}
            seen.update((branch, digest("=" + text), content)
                        for text, branch, noise, main in page.blocks if not noise and main != 1)
            hosts.extend([host] * (len(seen) + 1))
            rows.extend([(None, None, content), *seen])
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                         names=["host", "branch", "feature", "content"])


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """For each ``host``, the branches of its style tree whose own texts and child styles are alike on most pages.

    Pages that say the same, menus and the like aside, count as one: copies of an
    article are no sign of a template. A feature on k of a host's m different pages
    has the entropy log k / log m; a branch's importance is one less the mean entropy
    of its features over all pages. Three pages are added to m, so that few pages are no proof.
    """
    work = Workspace(pages.sparkSession, "style-tree")
    features = pages.select("host", "html").mapInArrow(_observed, "host string, branch long, feature long, content long").distinct()
    spread = features.groupBy("host", "branch", "feature").count().groupBy("host", "branch").agg(
        F.sum(F.col("count") * F.log("count")).alias("entropy"), F.sum("count").alias("seen"))
    # Where no feature repeats, the importance is 1.
    spread = work.save(spread.where("branch is null or entropy > 0"), "spread")
    number = spread.where("branch is null").select("host", F.log(F.col("seen") + 3).alias("most"))
    importance = 1 - F.col("entropy") / (F.col("seen") * F.col("most"))
    found = spread.where("branch is not null").join(number, "host").where(importance < LEAST_IMPORTANCE)
    return work.finish(found.groupBy("host").agg(F.collect_list("branch").alias("unimportant")), "style-tree")


def main_text(pages: DataFrame) -> DataFrame:
    """Add the column ``main_text`` to pages with ``url`` and ``html``.

    The text blocks of a page come in order, one to a line, with character
    references decoded and white space collapsed. Left out are scripts, styles,
    comments, what elements or whole class names and ids mark as menu, header, footer, sidebar, notice, advert,
    form or reader comments, and branches that the host's style tree finds
    unimportant. Text that stands directly in an article is never left out for
    being repeated. Of articles and the text outside them, the side with more
    text is the story, and the other one goes. Null or empty
    html gives an empty text. Pages without a host share one tree. A column that
    is called ``main_text`` already is replaced.
    """
    names = [c for c in pages.columns if c.lower() != "main_text"]
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    noise = unimportant_branches(pages.select(host.alias("host"), "html"))
    rows = pages.select(F.struct(*names).alias("row"), host.alias("host")).join(noise, "host", "left").select("row", "host", "unimportant")
    at = [n.lower() for n in names].index("html")
    schema = T.StructType([*pages.select(names).schema.fields, T.StructField("main_text", T.StringType())])

    def extract(batches):
        for batch in batches:
            columns = batch.column(0).flatten()
            hosts, low, texts = batch.column(1).to_pylist(), {}, []
            for row, html in enumerate(columns[at].to_pylist()):
                if hosts[row] not in low:
                    low[hosts[row]] = frozenset(batch.column(2)[row].as_py() or ())
                texts.append(Page(html or "").main_text(low[hosts[row]]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*names, "main_text"])
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each of ``pages``."""
    found = main_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
