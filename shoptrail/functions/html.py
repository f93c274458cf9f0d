"""Selecting elements from HTML pages inside Spark tasks.

One pass per page evaluates a whole set of selectors at once and keeps only what
they match: each element's descendant text, its attributes and its position in the
document.  No DOM is built, so memory per page is the size of the matches.

Most pages are plain markup, whose tags one regular expression tells apart, and the
attributes of tags that no selector asks for are never read, nor is what follows the
last element that can match.  Any other page goes through the standard library's
``html.parser``, with the same results.

Tree rules (those of a lenient HTML tree builder):

* void elements (``br``, ``img``, ...) never take children;
* an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element of that name is ignored;
* elements still open at the end of the input are closed there, so a
  truncated page keeps the text it has;
* text is the concatenation of descendant text nodes with entities decoded;
  a text node made only of white space counts as a single newline if it holds one,
  else as the selector's ``blank``, by default a single space (outside
  ``pre``/``textarea``); comments, scripts and styles add no text.

Class matching follows the two ways shop pages are queried: ``token`` matches
one class among the space-separated classes, ``exact`` compares the whole
class attribute, so ``filter-option miniature`` does not match the active
swatch ``filter-option miniature active``.

Each element gets ``idx`` (its number in document order among all elements)
and ``last`` (the largest ``idx`` among its descendants, or its own), so
element B lies inside element A exactly when ``A.idx < B.idx <= A.last``;
descendant tests then run as Spark array expressions.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
    "command", "frame", "image", "isindex", "nextid", "spacer",
])
NO_TEXT_ELEMENTS = frozenset(["script", "style"])
KEEP_SPACE_ELEMENTS = frozenset(["pre", "textarea"])
ASCII_SPACE = " \t\n\r\f"
# Elements whose content may be text even where it looks like tags.
RAW_ELEMENTS = NO_TEXT_ELEMENTS | {"title", "textarea", "iframe", "noembed", "noframes", "xmp", "plaintext"}
DECODED_RAW_ELEMENTS = NO_TEXT_ELEMENTS | {"title", "textarea"}

# Text up to the next end tag, start tag, comment or doctype in plain form; a last group for any other "<".
PLAIN_MARKUP = re.compile(r"""([^<]*+)(?:<(?:
    /([a-z][a-z0-9]*+)>
    |([a-z][a-z0-9]*+)((?:[ \t\n\r\f]++[a-zA-Z][-a-zA-Z0-9_:.]*+(?:="[^"]*+"|='[^']*+')?+)*+)[ \t\n\r\f]*+(/?)>
    |!--(?!-)(?:[^<>-]|-(?!-))*-->
    |![dD][oO][cC][tT][yY][pP][eE][ ][^<>\[\]]*>
    )|(<)|\Z)""", re.VERBOSE)
PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][-a-zA-Z0-9_:.]*)(?:="([^"]*)"|='([^']*)')?""")

# Pages parsed before their rows are handed on, which bounds the memory of a task.
PAGES_AT_ONCE = 128


@dataclass(frozen=True)
class Scope:
    """The first element matching tag and class; matches must lie inside it."""
    tag: str
    cls: str | None = None
    mode: str = "token"


@dataclass(frozen=True)
class Selector:
    """Elements of one tag (``None``: any) and class, in document order.

    ``first`` keeps only the first match; ``text`` collects descendant text;
    ``keep`` names the attributes to keep (``None``: all of them); ``blank`` is what
    a text node of white space without a newline becomes.
    """
    name: str
    tag: str | None
    cls: str | None = None
    mode: str = "token"
    within: Scope | None = None
    first: bool = False
    text: bool = True
    keep: tuple | None = None
    blank: str = " "


def class_matches(value: str | None, cls: str | None, mode: str) -> bool:
    if cls is None:
        return True
    if value is None:
        return False
    if mode == "exact":
        return value == cls
    return cls in value.split()


class _Match:
    __slots__ = ("parts", "attrs", "idx", "last", "blank")

    def __init__(self, parts, attrs, idx, blank):
        self.parts = parts
        self.blank = blank
        self.attrs = attrs
        self.idx = idx
        self.last = idx


@dataclass
class _Open:
    tag: str
    matches: list = field(default_factory=list)
    scopes: list = field(default_factory=list)


_UNSEEN, _OPEN, _DONE = 0, 1, 2


class PageScanner(HTMLParser):
    """Evaluates a list of selectors over one HTML document."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors = list(selectors)
        self.results = [[] for _ in self.selectors]
        self.scope_state = {s.within: _UNSEEN for s in self.selectors if s.within is not None}
        self.stack: list[_Open] = []
        self.capturing: list[_Match] = []
        self.pending: list[str] = []
        self.count = 0
        self.unclosed = 0
        self.no_text = 0
        self.keep_space = 0

    # -- text
    def handle_data(self, data):
        self.pending.append(data)

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.no_text or not self.capturing:
            return
        blank = not self.keep_space and not text.strip(ASCII_SPACE)
        if blank and "\n" in text:
            text, blank = "\n", False
        for m in self.capturing:
            m.parts.append(m.blank if blank else text)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Unknown declarations such as ``<![x]>`` are comments, as browsers read them."""
        return self.parse_bogus_comment(i, report)

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA["):
            self.pending.append(data[6:])
            self._flush()

    # -- elements
    def handle_starttag(self, tag, attrs):
        self._flush()
        self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._open(tag, attrs)
        self._close_top()

    def handle_endtag(self, tag):
        self._flush()
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag == tag:
                while len(stack) > i:
                    self._close_top()
                return

    def _open(self, tag, attrs):
        idx = self.count
        self.count += 1
        amap = {}
        for k, v in attrs:
            amap[k] = "" if v is None else v
        cls = amap.get("class")
        entry = _Open(tag)
        for i, s in enumerate(self.selectors):
            if s.tag is not None and s.tag != tag:
                continue
            if s.first and self.results[i]:
                continue
            if s.within is not None and self.scope_state[s.within] != _OPEN:
                continue
            if not class_matches(cls, s.cls, s.mode):
                continue
            kept = amap if s.keep is None else {k: amap[k] for k in s.keep if k in amap}
            m = _Match([] if s.text else None, kept, idx, s.blank)
            self.results[i].append(m)
            entry.matches.append(m)
            if s.text:
                self.capturing.append(m)
        for scope, state in self.scope_state.items():
            if state == _UNSEEN and scope.tag == tag and class_matches(cls, scope.cls, scope.mode):
                self.scope_state[scope] = _OPEN
                entry.scopes.append(scope)
        self.stack.append(entry)
        self.unclosed += len(entry.matches)
        if tag in NO_TEXT_ELEMENTS:
            self.no_text += 1
        if tag in KEEP_SPACE_ELEMENTS:
            self.keep_space += 1

    def _close_top(self):
        entry = self.stack.pop()
        last = self.count - 1
        self.unclosed -= len(entry.matches)
        for m in entry.matches:
            m.last = last
            if m.parts is not None:
                self.capturing = [c for c in self.capturing if c is not m]
        for scope in entry.scopes:
            self.scope_state[scope] = _DONE
        if entry.tag in NO_TEXT_ELEMENTS:
            self.no_text -= 1
        if entry.tag in KEEP_SPACE_ELEMENTS:
            self.keep_space -= 1

    # -- plain pages
    def read_plain(self, html: str, asked: dict) -> bool:
        """Read a page of plain markup; false, with the scanner spoilt, if it holds anything else."""
        stack, plain, others, raw = self.stack, {}, asked[None], None
        only_first = all(s.first for s in self.selectors)
        enough = end_of_classes(html, self.selectors)
        for m in PLAIN_MARKUP.finditer(html):
            if m.start() >= enough and not self.unclosed:
                break
            text, end, tag, attrs, slash, other = m.groups()
            if other or (raw and (end != raw or ("&" in text and raw not in DECODED_RAW_ELEMENTS))):
                return False
            if text and self.capturing:
                self.pending.append(unescape(text) if "&" in text else text)
                self._flush()
            if end:
                raw = None
                if stack and stack[-1] is plain.get(end):
                    stack.pop()
                    continue
                self.handle_endtag(end)
            elif tag:
                if tag in RAW_ELEMENTS:
                    if slash or "&" in attrs:
                        return False
                    raw = tag
                classes = asked.get(tag, others)
                if not classes or not ("&" in attrs or any([c in attrs for c in classes])):
                    self.count += 1
                    if not slash and tag not in VOID_ELEMENTS:
                        if tag not in plain:
                            plain[tag] = _Open(tag)
                        stack.append(plain[tag])
                    continue
                if "&" in attrs:
                    self.feed(html[m.end(1):m.end()])
                else:
                    self._open(tag, [(k.lower(), a or b) for k, a, b in PLAIN_ATTRIBUTE.findall(attrs)])
                    if slash or tag in VOID_ELEMENTS:
                        self._close_top()
            if only_first and not self.unclosed and all(self.results):
                break
        return True

    def finish(self):
        self.close()
        self._flush()
        while self.stack:
            self._close_top()
        return self.results


def end_of_classes(html: str, selectors) -> int:
    """Where the last class text asked for ends: no element after it can match."""
    classes = {s.cls for s in selectors} | {s.within.cls for s in selectors if s.within is not None}
    if not all(classes) or any("&" in c for c in classes):
        return len(html)
    end = max([html.rfind(c) + len(c) for c in classes if c in html], default=0)
    if html.find("&", end) >= 0:
        rest = unescape(html[end:])
        if any(c in rest for c in classes):
            return len(html)
    return end


def asked_classes(selectors) -> dict:
    """Per tag, texts of which its attributes must hold one for it to matter; under ``None`` those for all other tags."""
    asks = [*selectors, *(s.within for s in selectors if s.within is not None)]
    classes = {tag: [""] for tag in NO_TEXT_ELEMENTS | KEEP_SPACE_ELEMENTS}
    every = [s.cls or "" for s in asks if s.tag is None]
    for s in asks:
        if s.tag is not None:
            classes.setdefault(s.tag, list(every)).append(s.cls or "")
    return {tag: tuple(set(found)) for tag, found in classes.items()} | {None: tuple(set(every))}


def scan_page(html: str, selectors, asked: dict | None = None) -> list:
    """Matches of every selector as lists of dicts (text, attrs, idx, last)."""
    scanner = PageScanner(selectors)
    if not scanner.read_plain(html, asked or asked_classes(selectors)):
        scanner = PageScanner(selectors)
        scanner.feed(html)
    results = scanner.finish()
    out = []
    for s, matches in zip(scanner.selectors, results):
        out.append([{"text": "".join(m.parts) if m.parts is not None else None,
                     "attrs": list(m.attrs.items()), "idx": m.idx, "last": m.last}
                    for m in matches])
    return out


ELEMENT_ARROW = pa.list_(pa.struct([
    ("text", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("idx", pa.int32()),
    ("last", pa.int32()),
]))

ELEMENT_DDL = "array<struct<text:string,attrs:map<string,string>,idx:int,last:int>>"


def scan_batches(batches, selectors, html_col: str, passthrough):
    """mapInArrow body: parse each page of each batch once, and hand on the rows of a few pages at a time."""
    names = [s.name for s in selectors]
    asked = asked_classes(selectors)
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            cols = [[] for _ in names]
            errors = []
            for html in batch.column(html_col):
                html, err = html.as_py(), None
                found = [None for _ in names]
                if html is not None:
                    try:
                        found = scan_page(html, selectors, asked)
                    except Exception as exc:  # a page the tokenizer cannot read
                        found = [[] for _ in names]
                        err = f"{type(exc).__name__}: {exc}"
                for c, f in zip(cols, found):
                    c.append(f)
                errors.append(err)
            arrays = [batch.column(p) for p in passthrough]
            arrays += [pa.array(c, type=ELEMENT_ARROW) for c in cols]
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=list(passthrough) + names + ["parse_error"])


def select_elements(df, selectors, html_col: str = "html"):
    """Replace the HTML column of ``df`` by one array column per selector.

    Every other column passes through unchanged, followed by ``parse_error``
    (null unless the page could not be read).  ``mapInArrow`` stops Catalyst
    from pruning or filtering below it, so callers select and filter first.
    """
    from pyspark import cloudpickle
    from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

    # Ship this module by value so executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    selectors = list(selectors)
    passthrough = [c for c in df.columns if c != html_col]
    element_type = _parse_datatype_string(ELEMENT_DDL)
    schema = StructType(
        [df.schema[c] for c in passthrough]
        + [StructField(s.name, element_type) for s in selectors]
        + [StructField("parse_error", StringType())]
    )

    def run(batches):
        return scan_batches(batches, selectors, html_col, passthrough)

    return df.mapInArrow(run, schema)
