"""Per-page helper that finds journey cards in a captured result page.

This is the only Python that runs on executors. It reads one page with the standard
library's ``html.parser`` (entities decoded, ``script`` and ``style`` content skipped
as raw text; plainly written tags take a shorter way with the same result) and returns, in document order, every element that matches one of the
three sites' card rules, together with the few texts the site pipelines read. All
cleaning and typing happens afterwards in Spark expressions.

Card rules:

- Ouigo: ``div`` with ``role=button`` and a ``data-testid`` starting with
  ``e2e_journey-results_journeys_journey-item``;
- Renfe: ``div`` with the classes ``row`` and ``selectedTren``;
- Trainline: ``div`` whose ``data-test`` contains ``eu-journey-row`` and ``wrapper``.

A card is kept only when its own end tag closes it: a card still open when the page
ends (a truncated capture), or closed only by an enclosing element's end tag, is
dropped. The page's
logo labels (``alt`` of every ``img`` under an element of class ``trenes-enlaces``)
are returned as well, absent ``alt`` attributes skipped.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

OUIGO_CARD_PREFIX = "e2e_journey-results_journeys_journey-item"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote dd div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead tr ul "
    "button".split())
SKIP_TAGS = frozenset(("script", "style"))
_SPACES = re.compile(r"[ \t\r\n\f]+")
# Tags as most pages write them: values in double quotes, if any, and white space between attributes.
_PLAIN_TAG = re.compile(r"""
    </([a-zA-Z][a-zA-Z0-9]*)[ ]*>
    | <([a-zA-Z][a-zA-Z0-9]*) ((?:[ \t\r\n\f]+[a-zA-Z][-a-zA-Z0-9_:.]*(?:="[^"]*")?)*) [ \t\r\n\f]* (/?)>
    """, re.VERBOSE)
_ATTRIBUTE = re.compile(r'([a-zA-Z][-a-zA-Z0-9_:.]*)(?:="([^"]*)")?')
_RAW_END = {tag: re.compile(rf"</\s*{tag}\s*>", re.IGNORECASE) for tag in SKIP_TAGS}


def _inline(text: str) -> str:
    """Collapse HTML white space (not no-break spaces) and strip it from the ends."""
    return _SPACES.sub(" ", text).strip(" ")


def _block_text(parts: list[str]) -> str:
    """Visible text with one line per block, empty lines dropped."""
    lines = (_inline(x) for x in "".join(parts).split("\n"))
    return "\n".join(x for x in lines if x)


def card_site(tag: str, attrs: dict) -> str | None:
    if tag != "div":
        return None
    if attrs.get("role") == "button" and (attrs.get("data-testid") or "").startswith(OUIGO_CARD_PREFIX):
        return "Ouigo"
    classes = attrs.get("class") or ""
    if "selectedTren" in classes and {"row", "selectedTren"} <= set(classes.split()):
        return "Renfe"
    test = attrs.get("data-test") or ""
    if "eu-journey-row" in test and "wrapper" in test:
        return "Trainline"
    return None


def _first_values(attributes: list) -> dict:
    """Attributes by name; a repeated one keeps its first value."""
    return {k: "" if v is None else v for k, v in reversed(attributes)}


class _Collector:
    __slots__ = ("parts", "done")

    def __init__(self, done):
        self.parts: list[str] = []
        self.done = done


class _Card:
    __slots__ = ("order", "site", "card_id", "text", "lines", "times", "price_text",
                 "carrier_text", "fare_text", "span_state", "line_open", "price_open",
                 "title_open", "fare_open")

    def __init__(self, order, site, card_id):
        self.order = order
        self.site = site
        self.card_id = card_id
        self.text = None
        self.lines: list[str] = []
        self.times: list[str] = []
        self.price_text = None
        self.carrier_text = None
        self.fare_text = None
        self.span_state = 0  # 0 before the first span, 1 inside it, 2 after it
        self.line_open = False
        self.price_open = False
        self.title_open = False
        self.fare_open = False


class _Frame:
    __slots__ = ("tag", "collectors", "card", "on_close", "svg", "logos")

    def __init__(self, tag):
        self.tag = tag
        self.collectors: list[_Collector] = []
        self.card: _Card | None = None
        self.on_close = None
        self.svg = False
        self.logos = False


class CardParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Frame] = []
        self.active: list[_Collector] = []
        self.open_cards: list[_Card] = []
        self.cards: list[_Card] = []
        self.labels: list[str] = []
        self.skip = 0
        self.n_started = 0
        self.svg_depth = 0
        self.logo_depth = 0

    def read(self, html: str) -> None:
        """Read a whole page. What is not plain markup goes to the standard parser, up to the
        next ``>``, or to the end when it needs more than that."""
        at, find, plain = 0, html.find, _PLAIN_TAG.match
        while (tag_at := find("<", at)) >= 0:
            if tag_at > at and not self.skip:
                self._text(unescape(html[at:tag_at]))
            found = plain(html, tag_at)
            if found is None:
                at = find(">", tag_at) + 1 or len(html)
                self.feed(html[tag_at:at])
                if self.rawdata or self.cdata_elem:
                    break
                continue
            at = found.end()
            closed, tag, attributes, void = found.groups()
            if closed:
                self.handle_endtag(closed.lower())
                continue
            tag, attrs = tag.lower(), {}
            for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
                attrs.setdefault(name.lower(), unescape(value))
            self._start(tag, attrs, bool(void) or tag in VOID_TAGS)
            if tag in SKIP_TAGS and not void:
                end = _RAW_END[tag].search(html, at)
                if end is None:
                    return
                self.handle_endtag(tag)
                at = end.end()
        self.feed(html[at:])
        self.close()

    # -- element bookkeeping -------------------------------------------------
    def _collect(self, frame: _Frame, done) -> None:
        c = _Collector(done)
        frame.collectors.append(c)
        self.active.append(c)

    def _pop(self, explicit: bool = False) -> None:
        """Close the innermost element; ``explicit`` when its own end tag closed it."""
        frame = self.stack.pop()
        if frame.tag in SKIP_TAGS:
            self.skip -= 1
        if frame.svg:
            self.svg_depth -= 1
        if frame.logos:
            self.logo_depth -= 1
        if frame.tag in BLOCK_TAGS:
            self._text("\n")
        for c in reversed(frame.collectors):
            self.active.remove(c)
            c.done(c.parts)
        if frame.on_close:
            frame.on_close()
        if frame.card is not None:
            self.open_cards.remove(frame.card)
            if explicit:
                self.cards.append(frame.card)

    def _text(self, data: str) -> None:
        for c in self.active:
            c.parts.append(data)

    # -- parser callbacks ----------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, _first_values(attrs), void=tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, _first_values(attrs), void=True)

    def _start(self, tag, attrs, void):
        if self.skip:
            return
        if tag in ("li", "p") and self.stack and self.stack[-1].tag == tag:
            self._pop()
        if tag == "br":
            self._text("\n")
        if tag == "img" and self.logo_depth and "alt" in attrs:
            self.labels.append(attrs["alt"])
        if void:
            if tag in BLOCK_TAGS:
                self._text("\n")
            return
        frame = _Frame(tag)
        self.stack.append(frame)
        if tag in SKIP_TAGS:
            self.skip += 1
            return
        if tag in BLOCK_TAGS:
            self._text("\n")
        if "trenes-enlaces" in attrs.get("class", "").split():
            frame.logos = True
            self.logo_depth += 1
        if tag == "svg":
            frame.svg = True
            self.svg_depth += 1
        card = self.open_cards[-1] if self.open_cards else None
        if card is not None:
            self._card_parts(frame, tag, attrs, card)
        site = card_site(tag, attrs)
        if site is not None:
            card_id = attrs.get("data-testid") if site == "Ouigo" else (
                attrs.get("data-test") if site == "Trainline" else None)
            new = _Card(self.n_started, site, card_id)
            self.n_started += 1
            frame.card = new
            self.open_cards.append(new)
            self._collect(frame, lambda parts, c=new: setattr(c, "text", _block_text(parts)))

    def _card_parts(self, frame: _Frame, tag: str, attrs: dict, card: _Card) -> None:
        if tag == "span" and card.span_state == 0:
            card.span_state = 1
            frame.on_close = lambda c=card: setattr(c, "span_state", 2)
        elif tag == "div" and card.span_state == 1 and not card.line_open:
            card.line_open = True

            def line_done(parts, c=card):
                c.lines.append(_inline("".join(parts).replace("\n", " ")))
                c.line_open = False
            self._collect(frame, line_done)
        if tag == "time":
            self._collect(frame, lambda parts, c=card: c.times.append(_inline("".join(parts).replace("\n", " "))))
        if ("standard-ticket-price" in (attrs.get("data-test") or "")
                and card.price_text is None and not card.price_open):
            card.price_open = True
            self._collect(frame, lambda parts, c=card: setattr(c, "price_text", _inline("".join(parts).replace("\n", " "))))
        if tag == "title" and self.svg_depth and card.carrier_text is None and not card.title_open:
            card.title_open = True
            self._collect(frame, lambda parts, c=card: setattr(c, "carrier_text", _inline("".join(parts).replace("\n", " "))))
        if ("precio-final" in (attrs.get("class") or "").split()
                and card.fare_text is None and not card.fare_open):
            card.fare_open = True
            self._collect(frame, lambda parts, c=card: setattr(c, "fare_text", _inline("".join(parts).replace("\n", " "))))

    def handle_endtag(self, tag):
        if self.skip and tag not in SKIP_TAGS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i + 1:
                    self._pop()
                self._pop(explicit=True)
                return

    def handle_data(self, data):
        if not self.skip:
            self._text(data)


def parse_page(html: str) -> tuple[list[dict], list[str], bool]:
    """Cards (document order), logo labels and whether the page parsed at all."""
    parser = CardParser()
    try:
        parser.read(html)
    except Exception:  # a page that cannot be read yields nothing
        return [], [], False
    cards = sorted(parser.cards, key=lambda c: c.order)
    out = [
        {"site": c.site, "card_id": c.card_id, "card_text": c.text or "", "lines": c.lines,
         "times": c.times, "price_text": c.price_text, "carrier_text": c.carrier_text,
         "fare_text": c.fare_text}
        for c in cards
    ]
    return out, parser.labels, True
