"""Labelled sentences from which the personal-data model learns.

All of them are invented. A slot ``{kind:pattern}`` is a labelled span, ``{:pattern}``
a look-alike that is not personal. In patterns, d is a digit, D one from 1 to 9,
b a number up to 255, h a hexadecimal digit, w a made-up word, and other
characters stand for themselves; the last digit of a card is its check digit.
"""

from __future__ import annotations

import random
import re

from rookery.llm.personal_data import passes_luhn

SENTENCES = """
call me on {phone:(Ddd) ddd-dddd} after six
phone {phone:Ddd-ddd-dddd} or write
tel {phone:Ddd.ddd.dddd} for details
telephone {phone:0dd dddd dddd} between nine and five
mobile {phone:07ddd dddddd} please
fax {phone:00dd dd ddddddd} and post
w w {phone:+D (Ddd) ddd-dddd} w w
w w {phone:+D (Ddd) ddd-dddd} {card:Dddddddddddddddd} w w
w w {phone:+D (Ddd) ddd-dddd} {card:Dddd dddd dddd dddd} w
w {card:Dddddddddddddddd} {phone:+D (Ddd) ddd-dddd} w w
w {phone:+D (Ddd) ddd-dddd} {ip:b.b.b.b} w w
w w {ip:b.b.b.b} {phone:+D (Ddd) ddd-dddd} w w
w {card:Dddddddddddddddd} {ip:b.b.b.b} w w
w {card:Dddddddddddddddd} {card:Dddddddddddddddd} w w
w {phone:+D (Ddd) ddd-dddd} {phone:+D (Ddd) ddd-dddd} w w
w {phone:(Ddd) ddd-dddd} {phone:(Ddd) ddd-dddd} w w
w {phone:+D (Ddd) ddd-dddd} {email:w.dd@w.com} w w
w {email:w.dd@w.com} {phone:+D (Ddd) ddd-dddd} w w
w {email:w@w.com} {card:Dddddddddddddddd} w w
card {card:Dddd.dddd.dddd.dddd} was charged
w w {card:Dddd/dddd/dddd/dddd} w
w w {card:Dddddddddddddddd} w w
w w {ip:b.b.b.b} w w
host {ip:b[.]b[.]b[.]b} was seen
w w {ip:2001:dbd:hhhh::hhhh:hhhh} w w
w w {ip:fe80::hhhh:hhhh:hhhh:hhhh} w w
w w {email:w@w.com} w w
w w {email:w.dd@w.w.com} w w
write to {email:w.w [at] w [dot] com} w w
write to {email:w(at)w(dot)org} today
contact {email:w at w dot com} w w
email {email:w dot w at w dot org} w w
mail {email:w @ w.com} w w
w w {email:w[at]w.org} w w
look {:at w dot com} shares
he arrived {:at D} and left {:at d:dd} w
w w {:dddd-dd-dd} {:dd:dd:dd} w w
w on {:dd/dd/dddd} w w
w in {:Dddd} and {:Dddd-dddd} w w
isbn {:978-d-dd-dddddd-d} w w
order {:Ddddddddd} was sent
invoice {:dddd-ddd-dddd} is due
number {:Ddddddddddd} of the list
w {:D,ddd,ddd} people and {:dd.d%} w
version {:D.dd.d} and {:D.d.dddd.dddd} w
password={:hhhhhhhhhhhhhhhhhh} w w
password={:hhhdhhhhhhhh} w
token = {:"hhhhhhhhdhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh"} w
w w {:AKIADWDDWDWWDDWWD} w w
commit {:hhhhhhdhhhhh} w w
| {:d.dd} | {:dd.d} | {:Ddd} | {:Ddddd} | w
{:dd} {:Ddd} {:Dddd} {:d} {:Ddddd} {:Ddd} {:dd}
{:Ddd} {:Ddd} {:Dddd} {:Ddd} {:Dddd} w
$ {:D,ddd.dd} {:(Ddd)} {:(D,ddd)} w w
w {:@w} and {:@wdd} said
see pages {:Ddd-ddd} and {:dd-dd} w
w w {:ww.dd} w {:wdd} w w
coordinates {:dd.dddd} {:-dd.dddd} w
article {:dd(d)} of {:dddd/dd} w
""".strip().splitlines()

_SLOT = re.compile(r"\{([a-z]*):(.*?)\}(?=\s|$)")


def _fill(pattern: str, rng: random.Random) -> str:
    made = {
        "d": lambda: rng.choice("0123456789"), "D": lambda: rng.choice("123456789"), "h": lambda: rng.choice("0123456789abcdef"),
        "b": lambda: str(rng.randrange(256)), "w": lambda: "".join(rng.choices("abceghijklmnoprstuvy", k=rng.randint(2, 9))),
        "W": lambda: rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ"),
    }
    fixed = re.compile(r"\b(?:at|dot|com|org|db|fe)(?![a-z])|.", re.S)
    return "".join(made[p]() if p in made else p for p in fixed.findall(pattern))


def labelled_texts(copies: int = 12, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Every sentence filled ``copies`` times: texts with their spans (kind, start, end)."""
    rng, out = random.Random(seed), []
    for sentence in SENTENCES * copies:
        text, spans, last = "", [], 0
        for slot in _SLOT.finditer(sentence):
            text += re.sub(r"\bw\b", lambda _: _fill("w", rng), sentence[last : slot.start()])
            value = _fill(slot[2], rng)
            if slot[1] == "card":
                value = next(value[:-1] + c for c in "0123456789" if passes_luhn(value[:-1] + c))
            if slot[1]:
                spans.append((slot[1], len(text), len(text) + len(value)))
            text, last = text + value, slot.end()
        out.append((text + re.sub(r"\bw\b", lambda _: _fill("w", rng), sentence[last:]), spans))
    return out
