"""Web pages as trees of blocks, and what a model sees of each block."""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

#: Elements that start a block of their own.
BLOCKS = set("""html body article main section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
table thead tbody tfoot tr td th caption blockquote pre figure figcaption form fieldset legend address details
summary dialog menu center hr""".split())
#: Elements whose content is never text of the page.
HIDDEN = set("""head script style noscript template iframe svg annotation object canvas audio video select textarea
button title""".split())
#: Of those, elements that cannot close themselves with a slash.
RAW = {"head", "script", "style", "textarea", "title"}
#: An open element of the first kind ends where one of the second begins.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
        "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
ENDED_BY = {tag: [name for name, ends in ENDS.items() if tag in ends] for tag in BLOCKS}
#: Elements that keep the search for such an open element inside.
SCOPES = ("ul", "ol", "dl", "table")

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)"""
                  r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.DOTALL)
_CLOSING = {tag: re.compile(rf"</{tag}\b[^>]*+>" + (r"|<body\b" if tag == "head" else ""), re.IGNORECASE)
            for tag in HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

TAGS = [{"article", "main"}, {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure"},
        {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"}, {"nav", "menu"},
        {"aside", "dialog"}, {"header"}, {"footer"}, {"form", "fieldset"}]
#: Words in class, id and role that pages use for text, and for what stands around it.
TEXT_NAMES = set("article content main post entry story text body page hentry".split())
OTHER_NAMES = set("""nav navigation navbar menu breadcrumb breadcrumbs header masthead topbar footer bottom sidebar
aside rail widget ad ads advert advertisement adverts banner promo promotion sponsor sponsored cookie cookies consent
notice alert popup modal overlay newsletter subscribe signup login search form comment comments reply replies respond
disqus discussion related recommended share sharing social tags pagination pager toolbar contentinfo complementary
gdpr privacy""".split())


@dataclass
class Block:
    tag: str
    parent: int
    depth: int
    names: list[str]
    label: str | None = None
    place: int = 0  #: among its siblings
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 1


def read_page(source: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of a page, the first being the whole, and its texts with their blocks in order.

    Of a hidden element without an end, only the text up to the next tag is left out.
    The time grows with the length of the page, however its elements are nested.
    """
    blocks, open_, texts = [Block("", -1, 0, [])], [0], []
    places = defaultdict(list)  # where elements of a kind stand among the open ones
    endless = set()  # hidden elements that no closing tag follows any more
    run, at, links, linked = [], 0, 0, 0

    def end_run():
        nonlocal linked
        if run:
            text = " ".join("".join(run).split())
            if text:
                texts.append((open_[-1], text))
                blocks[open_[-1]].chars += len(text)
                blocks[open_[-1]].linked += min(linked, len(text))
            run.clear()
            linked = 0

    def add(text):
        nonlocal linked
        if text:
            text = html.unescape(text)
            run.append(text)
            linked += len(text) if links else 0

    def close(place):
        for number in reversed(open_[place:]):
            places[blocks[number].tag].pop()
        del open_[place:]

    # No tag begins after the last bracket, but a comment without an end can.
    end = source.rfind(">") + 1
    end = len(source) if "<!--" in source[end:] else end
    while match := _TAG.search(source, at, end):
        add(source[at:match.start()])
        at = match.end()
        closes, tag = match[1], (match[2] or "").lower()
        if tag in HIDDEN and not closes:
            if tag not in RAW and match[3].endswith("/"):
                continue
            after = None if tag in endless else _CLOSING[tag].search(source, at)
            if after:
                at = after.start() if after[0][1] != "/" else after.end()
            else:
                endless.add(tag)
                following = source.find("<", at)
                at = following if following >= 0 else len(source)
        elif tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS:
            end_run()
            if closes:
                if places[tag]:
                    close(places[tag][-1])
                continue
            ended = max((places[name][-1] for name in ENDED_BY[tag] if places[name]), default=0)
            if ended > max((places[name][-1] for name in SCOPES if places[name]), default=0):
                close(ended)
            if tag != "hr":
                names = [w for m in _NAMES.findall(match[3]) for w in re.findall("[a-z]+", "".join(m).lower())]
                label = re.search('data-label="(in|out)"', match[3])
                siblings = blocks[open_[-1]].children
                blocks.append(Block(tag, open_[-1], len(open_), names, label and label[1], len(siblings)))
                siblings.append(len(blocks) - 1)
                places[tag].append(len(open_))
                open_.append(len(blocks) - 1)
        elif tag:
            blocks[open_[-1]].tags += 1
    add(source[at:])
    end_run()
    return blocks, texts


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Numbers for each block: its element and names, those above it, size, links and siblings."""
    chars, linked, tags = ([getattr(b, name) for b in blocks] for name in ("chars", "linked", "tags"))
    for number in range(len(blocks) - 1, 0, -1):
        for total in (chars, linked, tags):
            total[blocks[number].parent] += total[number]
    rows, above = [], []
    for number, block in enumerate(blocks):
        text = sum(n in TEXT_NAMES for n in block.names) + (block.tag in TAGS[0])
        other = sum(n in OTHER_NAMES for n in block.names) + any(block.tag in t for t in TAGS[4:])
        up = above[block.parent] if number else (0, 0)
        above.append((up[0] or text > 0, up[1] or other > 0))
        siblings = blocks[block.parent].children if number else [0]
        whole = chars[block.parent] if number else chars[0]
        rows.append([
            *(float(block.tag in group) for group in TAGS), text, other, *up, block.depth,
            math.log1p(chars[number]), linked[number] / max(1, chars[number]), chars[number] / max(1, chars[0]),
            chars[number] / tags[number], len(siblings), block.place / len(siblings), chars[number] / max(1, whole), len(block.children)])
    return rows
