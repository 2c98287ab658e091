"""Reading job cards out of a stored listing page.

A listing page holds job cards (elements with class token ``job-primary``)
and a "next" control. This module walks one page and returns the raw fields
of every card; everything after that (salary parsing, validation, labelling)
is done with Spark expressions. A page is split at its angle brackets, and what
a tag means at its place is looked up once it was met there, so most Python work
is per field of a card; the tokenizer follows the lenient rules of browsers for the markup that occurs
in stored pages: void elements (``<br>``) need no end tag, an end tag closes
the nearest open element of its name, stray end tags are ignored, and
``script``/``style`` content is raw text.

Selectors, matched on whole class tokens; single fields take the first match
inside the card:

==================  ==========================================  ============
field               selector                                    value
==================  ==========================================  ============
job_name            ``.job-name a``                             text
job_link            ``.job-name a``                             href
job_area            ``.job-area``                               text
salary_text         ``.job-limit .red``                         text
requirement_html    ``.job-limit.clearfix > p``                 inner markup
company_name        ``.company-text .name a``                   text
company_html        ``.company-text > p``                       inner markup
company_category    ``.company-text .false-link``               text
company_welfare     ``.info-desc``                              text
tags                ``.tag-item`` (every match)                 text
has_next (page)     ``.next`` without ``.disabled``             exists
==================  ==========================================  ============

Text is the element's text content with entities decoded, every run of white
space (``<br>`` included) made one space, and trimmed. Inner markup keeps
child elements, with the divider always written ``<em class="vline"></em>``;
``*_parts`` hold the exact text of the pieces between dividers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pyarrow as pa

DIVIDER = '<em class="vline"></em>'

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_SPACE_RUN = re.compile(r"[ \t\n\r\f]+")

# One markup construct: comment, declaration or processing instruction, end
# tag, or start tag (attributes may hold ``>`` inside quotes).
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*>?"
    r"|</([a-zA-Z][^\s/>]*)[^>]*>?"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S,
)
# What stands between the angle brackets of an end tag, or of a start tag whose quotes are all closed.
_WHOLE_TAG = re.compile(
    r"/([a-zA-Z][^\s/>]*)[^>]*"
    r"|([a-zA-Z][^\s/>\"']*+)((?:[\s/](?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)?)"
)
# What a parser keeps from earlier tags at most, and the characters that a kept tag has at most: a page may hold
# whole images in its attributes.
MAX_KEPT = 50_000
MAX_TAG_LENGTH = 500
_ATTR = re.compile(r"""([^\s=/>][^\s=/>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
RAW_TEXT_TAGS = ("script", "style")


def _attribute(raw: str, name: str) -> str | None:
    """The first attribute of a name; text inside another attribute's value isn't taken for one."""
    for m in _ATTR.finditer(raw):
        if m.group(1).lower() == name:
            value = next((v for v in m.groups()[1:] if v is not None), None)
            return None if value is None else unescape(value)
    return None


def _class_tokens(raw: str) -> frozenset:
    if "class" not in raw and "CLASS" not in raw.upper():
        return frozenset()
    return frozenset((_attribute(raw, "class") or "").split())


def _attributes(raw: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        out.append((name, None if value is None else unescape(value)))
    return out

TEXT_FIELDS = (
    "job_name",
    "job_area",
    "salary_text",
    "company_name",
    "company_category",
    "company_welfare",
)
MARKUP_FIELDS = ("requirement", "company")
#: Fields that an element may hold by its tag or a class, in the order in which they are read.
FIELDS_OF_TAG = {"job_name": "a", "requirement": "p", "company_name": "a", "company": "p"}
FIELDS_OF_CLASS = {
    "job_area": "job-area",
    "salary_text": "red",
    "company_category": "false-link",
    "company_welfare": "info-desc",
    "tags": "tag-item",
}
#: Classes that selectors ask for; others change nothing.
SELECTOR_CLASSES = frozenset(
    "job-primary next disabled vline job-name job-limit clearfix company-text name".split()
) | frozenset(FIELDS_OF_CLASS.values())


def clean_text(raw: str) -> str:
    return _SPACE_RUN.sub(" ", raw).strip(" ")


class _Kind:
    """What a start tag means by its name and classes, whatever else it holds."""

    __slots__ = ("tag", "classes", "closed", "void", "raw_text", "divider", "card", "next", "fields")

    def __init__(self, tag: str, classes: frozenset, closed: bool):
        self.tag = tag
        self.classes = classes
        self.closed = closed
        self.void = closed or tag in VOID_TAGS
        self.raw_text = tag in RAW_TEXT_TAGS and not closed
        self.divider = tag == "em" and "vline" in classes
        self.card = "job-primary" in classes
        self.next = "next" in classes and "disabled" not in classes
        self.fields = [field for field, name in FIELDS_OF_TAG.items() if name == tag]
        self.fields += [field for field, name in FIELDS_OF_CLASS.items() if name in classes]


class _Open:
    """An open element and those around it."""

    __slots__ = ("outer", "tag", "classes", "within", "fields", "card", "found_outside", "text", "markup", "places")

    def __init__(self, outer: _Open | None, kind: _Kind | None = None, fields: tuple = (), found_outside=None):
        self.outer = outer
        self.tag = kind and kind.tag
        self.classes = kind.classes if kind else frozenset()
        # Classes of this element and all around it; a name counts if it stands in company text.
        around = outer.within if outer else frozenset()
        self.within = around | (self.classes if "company-text" in around else self.classes - {"name"})
        self.fields = fields
        self.card = kind is not None and kind.card
        self.found_outside = found_outside  # for a card, the fields found so far in the card around it
        self.text = bool(outer and outer.text) or any(f not in MARKUP_FIELDS for f in fields)
        self.markup = bool(outer and outer.markup) or any(f in MARKUP_FIELDS for f in fields)
        self.places: dict[frozenset | None, _Place] = {}

    def holds(self, field: str) -> bool:
        """Whether the field's selector allows an element right inside this one."""
        if field == "job_name":
            return "job-name" in self.within
        if field == "salary_text":
            return "job-limit" in self.within
        if field == "requirement":
            return {"job-limit", "clearfix"} <= self.classes
        if field == "company_name":
            return "name" in self.within
        if field == "company":
            return "company-text" in self.classes
        if field == "company_category":
            return "company-text" in self.within
        return True


class _Place:
    """All that the meaning of the next tag depends on: open elements and the single fields that the card has so far."""

    __slots__ = ("open", "found", "heard", "steps", "bare")

    def __init__(self, open_: _Open, found: frozenset | None):
        self.open = open_
        self.found = found  # None outside of cards
        self.heard = open_.text or open_.markup  # whether text belongs to a field
        self.steps: dict[_Kind | str, tuple] = {}  # by start tag kind or end tag name: next place, and what to do
        self.bare: dict[str, tuple] = {}  # the same for whole tags without text behind them, with their attributes


class _Markup:
    """Inner markup of an open element, and its text between dividers."""

    __slots__ = ("field", "markup", "parts", "depth_skip")

    def __init__(self, field: str):
        self.field = field
        self.markup: list[str] = []
        self.parts: list[list[str]] = [[]]
        self.depth_skip = 0  # open elements from the divider inwards

    def add(self, text: str) -> None:
        if not self.depth_skip:
            self.markup.append(text)
            self.parts[-1].append(text)

    def start_tag(self, kind: _Kind, attrs: str) -> None:
        if self.depth_skip:
            self.depth_skip += not kind.void
        elif kind.divider:
            self.markup.append(DIVIDER)
            self.parts.append([])
            self.depth_skip = int(not kind.void)
        else:
            self.markup.append(_start_tag_markup(kind.tag, _attributes(attrs)))

    def end_tag(self, tag: str) -> None:
        if self.depth_skip:
            self.depth_skip -= 1
        else:
            self.markup.append(f"</{tag}>")


_NO_FIELDS = dict.fromkeys(
    [*TEXT_FIELDS, "job_link", *(f + kind for f in MARKUP_FIELDS for kind in ("_html", "_parts"))]
)


def _new_card(card_no: int) -> dict:
    return {**_NO_FIELDS, "card_no": card_no, "tags": []}


def _start_tag_markup(tag: str, attrs) -> str:
    out = [tag]
    for k, v in attrs:
        out.append(k if v is None else f'{k}="{v}"')
    return "<" + " ".join(out) + ">"


def _raw_text_end(html: str, tag: str, pos: int) -> int:
    stop = re.compile(r"</" + tag + r"\s*>", re.I).search(html, pos)
    return len(html) if stop is None else stop.start()


class CardParser:
    """Collects the cards of pages and whether they have an enabled next control.

    Pages of a site share their layout, so a parser keeps what it has worked
    out: which tag leads from which place to which, and what to do there. Only
    fields of cards take work on every page. Use one parser for many pages.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._kept = 0
        self._tags: dict[str, tuple[_Kind | str, str]] = {}
        self._kinds: dict[tuple, _Kind] = {}
        self._top = _Place(_Open(None), None)

    def _keep(self, known: dict, key, value):
        if self._kept < MAX_KEPT:
            self._kept += 1
            known[key] = value
        return value

    # -- tags --------------------------------------------------------------
    def _start_tag(self, name: str, attrs: str) -> tuple[_Kind, str]:
        tag = name.lower()
        # A slash ends void elements and the empty divider; others stay open until their end tag.
        closed = attrs.endswith("/") and (tag in VOID_TAGS or "vline" in _class_tokens(attrs))
        attrs = attrs[:-1] if closed else attrs
        key = tag, _class_tokens(attrs) & SELECTOR_CLASSES, closed
        return self._kinds.get(key) or self._keep(self._kinds, key, _Kind(*key)), attrs

    def _tag(self, inside: str) -> tuple[_Kind | str, str] | None:
        """Start tag kind or end tag name of ``<inside>``, and attributes.

        None if it is no tag or what follows on the page may belong to it too.
        """
        m = _WHOLE_TAG.fullmatch(inside)
        if m is None:
            return None
        end_name, name, attrs = m.groups()
        tag = self._start_tag(name, attrs) if end_name is None else (end_name.lower(), "")
        return self._keep(self._tags, inside, tag) if len(inside) <= MAX_TAG_LENGTH else tag

    # -- places --------------------------------------------------------------
    def _place(self, open_: _Open, found: frozenset | None) -> _Place:
        return open_.places.get(found) or self._keep(open_.places, found, _Place(open_, found))

    def _step(self, place: _Place, tag: _Kind | str) -> tuple[_Place, tuple | None, tuple | None]:
        """The place behind a tag, and what to do: ended elements, start tag kind and the fields that it holds.

        Most fields hold nothing but text. For them, the third value has the end
        tag that must follow for that, the place behind it and the fields.
        """
        opened, found = place.open, place.found
        start = None if isinstance(tag, str) else tag
        if start is None:
            last = opened  # an end tag closes the nearest open element of its name
            while last is not None and last.tag != tag:
                last = last.outer
        else:  # a paragraph ends where the next one starts
            last = opened if start.tag == "p" == opened.tag and not start.closed else None
        ended = []
        while last is not None and opened is not last.outer:
            if opened.fields or opened.card or opened.outer.markup:
                ended.append(opened)
            found = opened.found_outside if opened.card else found
            opened = opened.outer
        fields: tuple = ()
        busy = busy_before = bool(ended)
        if start is not None:
            outside, around = found, opened
            found = frozenset() if start.card else found
            if found is not None:
                fields = tuple(f for f in start.fields if f not in found and around.holds(f))
                found = found.union(fields) - {"tags"}
            busy = busy or bool(fields) or start.card or start.next or around.markup or (start.tag == "br" and around.text)
            if not start.void:
                opened = _Open(around, start, fields, outside)
            elif start.card:
                found = outside
        short = None
        if fields and not (busy_before or start.void or start.raw_text or start.card or start.next):
            if not (around.text or opened.markup):
                short = f"/{start.tag}>", self._place(around, found), fields
        step = self._place(opened, found), (ended, start, fields) if busy else None, short
        return self._keep(place.steps, tag, step)

    # -- fields --------------------------------------------------------------
    def _set_text(self, field: str, text: str) -> None:
        if field == "tags":
            self._open_cards[-1]["tags"].append(clean_text(text))
        else:
            self._open_cards[-1][field] = clean_text(text)

    def _end_fields(self, fields: tuple, card: bool) -> None:
        for field in fields:
            if field in MARKUP_FIELDS:
                done = self._markups.pop()
                self._open_cards[-1][done.field + "_html"] = "".join(done.markup)
                self._open_cards[-1][done.field + "_parts"] = ["".join(p) for p in done.parts]
                continue
            self._set_text(field, "".join(self._texts[self._text_starts.pop() :]))
            if not self._text_starts:
                self._texts.clear()
        if card:
            self._open_cards.pop()

    def _do(self, ended: list[_Open], start: _Kind | None, fields: tuple, attrs: str) -> None:
        for el in ended:
            self._end_fields(el.fields, el.card)
            for markup in self._markups:
                markup.end_tag(el.tag)
        if start is None:
            return
        for markup in self._markups:
            markup.start_tag(start, attrs)
        if start.tag == "br" and self._text_starts:
            self._texts.append(" ")
        if start.next:
            self.has_next = True
        if start.card:
            self.cards.append(_new_card(len(self.cards)))
            self._open_cards.append(self.cards[-1])
        for field in fields:
            if field in MARKUP_FIELDS:
                self._markups.append(_Markup(field))
                continue
            self._text_starts.append(len(self._texts))
            if field == "job_name":
                self._open_cards[-1]["job_link"] = _attribute(attrs, "href")
        if start.void:
            self._end_fields(fields, start.card)

    # -- pages ---------------------------------------------------------------
    def parse(self, html: str | None) -> tuple[bool, list[dict]]:
        """``(has_next, cards)`` for one page; a null page has neither.

        Most tags end at the next angle bracket. Only comments, raw text and tags
        with an angle bracket inside are matched on the page.
        """
        if self._kept >= MAX_KEPT:
            self._forget()
        self.has_next = False
        self.cards: list[dict] = []
        self._open_cards: list[dict] = []  # innermost last, as in the next two
        self._markups: list[_Markup] = []
        self._text_starts: list[int] = []  # for each open text field, where its text starts in:
        self._texts: list[str] = []
        tags, place = self._tags, self._top
        pieces = (html or "").split("<")
        numbered = enumerate(pieces)
        next(numbered)
        at, start = 1, len(pieces[0])  # a piece and where its angle bracket stands
        for n, piece in numbered:
            known = place.bare.get(piece)
            if known is not None:
                place, todo, attrs = known
                if todo is not None:
                    self._do(*todo, attrs)
                continue
            inside, closed, text = piece.partition(">")
            tag = (tags.get(inside) or self._tag(inside)) if closed else None
            raw = False
            if tag is None or (tag[0].__class__ is _Kind and tag[0].raw_text):
                start += sum(map(len, islice(pieces, at, n))) + n - at
                end = start + len(piece) + 1
                if tag is None:
                    m = _TOKEN.match(html, start)
                    read = start if m is None else m.end()
                    if m is not None and m.group(1) is not None:
                        tag = m.group(1).lower(), ""
                    elif m is not None and m.group(2) is not None:
                        tag = self._start_tag(m.group(2), m.group(3))
                else:
                    read = end - len(text)
                raw = tag is not None and tag[0].__class__ is _Kind and tag[0].raw_text
                text_start = read
                if raw:
                    read = _raw_text_end(html, tag[0].tag, read)
                while end < read:
                    n, piece = next(numbered)
                    end += len(piece) + 1
                at, start = n, end - len(piece) - 1
                text = html[text_start : read if raw else end]
                piece = None
            if tag is not None:
                what, attrs = tag
                before = place
                place, todo, short = place.steps.get(what) or self._step(place, what)
                if short is not None and text and piece is not None and pieces[n + 1 : n + 2]:
                    end_tag, behind, fields = short
                    if pieces[n + 1].startswith(end_tag):
                        next(numbered)
                        place = behind
                        text = unescape(text) if "&" in text else text
                        for field in fields:
                            self._set_text(field, text)
                            if field == "job_name":
                                self._open_cards[-1]["job_link"] = _attribute(attrs, "href")
                        continue
                if todo is not None:
                    self._do(*todo, attrs)
                if piece is not None and (not text or (not place.heard and text.isspace())):
                    if len(piece) <= MAX_TAG_LENGTH:
                        self._keep(before.bare, piece, (place, todo, attrs))
            if text and place.heard:
                text = unescape(text) if "&" in text and not raw else text
                if place.open.text:
                    self._texts.append(text)
                for markup in self._markups:
                    markup.add(text)
        opened = place.open
        while opened.outer is not None:
            self._do([opened], None, (), "")
            opened = opened.outer
        return self.has_next, self.cards


def parse_page(html: str | None) -> tuple[bool, list[dict]]:
    """``(has_next, cards)`` for one page; a null page has neither."""
    return CardParser().parse(html)


ARROW_CARD = pa.struct(
    [
        ("card_no", pa.int32()),
        ("job_name", pa.string()),
        ("job_area", pa.string()),
        ("salary_text", pa.string()),
        ("requirement_html", pa.string()),
        ("requirement_parts", pa.list_(pa.string())),
        ("company_name", pa.string()),
        ("company_html", pa.string()),
        ("company_parts", pa.list_(pa.string())),
        ("company_category", pa.string()),
        ("company_welfare", pa.string()),
        ("tags", pa.list_(pa.string())),
        ("job_link", pa.string()),
    ]
)

ARROW_PAGE = ("page_id", "has_next", "n_cards", "cards")
#: Pages parsed before their cards are handed on.
PAGES_AT_ONCE = 100


def parse_arrow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(page_id, html, ...)`` batches to parsed page batches; other columns follow as they are.

    Parsed cards take far more memory than their page, so few pages are held at a time.
    """
    parser = CardParser()
    for batch in batches:
        others = [c for c in batch.schema.names if c not in ("page_id", "html")]
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            parsed = [parser.parse(html.as_py()) for html in part.column("html")]
            columns = [
                part.column("page_id").cast(pa.int64()),
                pa.array([has_next for has_next, _ in parsed], pa.bool_()),
                pa.array([len(cards) for _, cards in parsed], pa.int32()),
                pa.array([cards for _, cards in parsed], pa.list_(ARROW_CARD)),
            ]
            yield pa.RecordBatch.from_arrays(columns + [part.column(c) for c in others], names=[*ARROW_PAGE, *others])


def count_arrow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: ``(page_id, ts, html)`` to ``(page_id, ts, n_cards)``."""
    parser = CardParser()
    for batch in batches:
        counts = [len(parser.parse(html.as_py())[1]) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("ts"), pa.array(counts, pa.int32())],
            names=["page_id", "ts", "n_cards"],
        )
