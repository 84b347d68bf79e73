"""Labelled training examples for the default PII model. All values are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, digits

# Templates by entity type. "#" is a random digit, <a|b> a random choice, and {name} a generated placeholder value.
# The « » markers delimit the entity; everything outside them is context.
_ENTITY_TEMPLATES = {
    "email": (
        "«{user}@{host}»",
        "«{user}@{host}»",
        "<Email:|mailto:|contact >«{user}@{host}»",
        "«{user}< [at] |[at]| (at) |(at)>{word}<.| [dot] |[dot]| (dot) |(dot)| dot >{domain}»",
    ),
    "ip": (
        "«{octet}.{octet}.{octet}.{octet}»<||:####>",
        "«2001:{hex}:{hex}<::|:{hex}:{hex}:{hex}:{hex}:>{hex}»",
    ),
    "card": ("<||card |Visa: |card number >«{card}»",),
    "phone": (
        "«+<#|##> <(###) ###-####|### ### ####|## #### ####|# ## ## ## ##|### #######>»",
        "<||call |Phone: |tel. >«<(###) ###-####|###-###-####|###.###.####|1-###-###-####|+###########>»",
        "<call |Phone: |tel. |Fax >«<###-####|0### ### ####|0# ## ## ## ##|##########>»",
    ),
    "national_id": (
        "<|SSN |SSN: |social security number >«###-##-####»",
        "<SSN|passport no.> «#########»",
    ),
    "address": (
        "«<#|##|###|####> {Word}<|| {Word}> <Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard>»",
    ),
    "name": (
        "<|||Dear >«<Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra><.|> {Word}<| {Word}>»",
        "<My name is|my name is|Full name:|Dear|Regards,|Sincerely,|signed by> «{Word} {Word}»",
    ),
    "secret": (
        '<token|secret|password|api_key>< = |: |=>"«{key}»"',
        "<token|secret|password|api_key|Bearer>< = |: |=| >«{key}»",
    ),
}
# Negative examples: numbers and codes that are not PII.
_NEGATIVE_TEMPLATES = (
    "<#|##|###|####|#####|######>",
    "<#|##|###|####> <{word}|{Word}|{Word} {Word}>",
    "<19##-0#-1#|1#/0#/20##|1#.0#.20##|1#:3#|1#:3#:0#|19##-20##|(19##)|[##]>",
    "<$#,###.##|#,###,###|##.#%|#.##|###.###|€##>",
    "<version |Version |v||{WORD} {WORD}-{WORD} |{Word}, Version ><#.#|#.#|#.##.#|#.#.#.####>",
    "<order |invoice no. |serial |ISBN |pages ><##########|###-####|###-#-##-######-#|#########|##-##>",
    "<||order >{not_card}",
    "{not_card}",
    "<3##.{octet}.{octet}.{octet}|{octet}.{octet}.{octet}.9##|{octet}.7##.{octet}.{octet}>",
    "<Dear {Word},|Dear {Word} {word}|signed by {Word}.>",
    "<commit |checksum: |sha ||>{key}",
    "<@{word}|{word}#|{WORD}-###|## @ $#|https://{host}/{word}/####>",
)
_FILLER_TEMPLATES = ("{word}",) * 8 + (
    "{word},",
    "{word}.",
    "{Word}",
    "{WORD}",
    "<at|the|to|or|st|dot|key|call|card>",
    "-",
)
_CONTEXT_TEMPLATES = ("%s",) * 6 + ("%s.", "%s,", "(%s)", '"%s"', "%s!!", "| %s |")


def generate_labelled_lines(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield lines of filler words, entities and negative examples, each with its (kind, start, end) spans."""
    rng = Random(seed)
    for _ in range(count):
        line, spans = "", []
        for _ in range(rng.randint(1, 2)):
            line += "".join(
                f"{_fill_template(filler, rng)} "
                for filler in rng.choices(_FILLER_TEMPLATES, k=rng.randint(0, 5))
            )
            kind = rng.choice([*_ENTITY_TEMPLATES, *[None] * 6])
            fragment = rng.choice(_CONTEXT_TEMPLATES) % _fill_template(
                rng.choice(_ENTITY_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES)), rng
            )
            if kind:
                spans.append(
                    (
                        kind,
                        len(line) + fragment.index("«"),
                        len(line) + fragment.index("»") - 1,
                    )
                )
            line += re.sub("[«»]", "", fragment) + " "
        trailing_fillers = ["{word}", *rng.choices(_FILLER_TEMPLATES, k=3)][
            : rng.randint(0, 4)
        ]
        yield line + " ".join(
            _fill_template(filler, rng) for filler in trailing_fillers
        ), spans


def _fill_template(template: str, rng: Random) -> str:
    template = re.sub(
        "<(.*?)>", lambda match: rng.choice(match[1].split("|")), template
    )
    template = re.sub("#", lambda _: rng.choice(digits), template)
    return re.sub(
        r"\{(\w+)}", lambda match: _generate_placeholder_value(match[1], rng), template
    )


def _generate_placeholder_value(name: str, rng: Random) -> str:
    match name:
        case "word" | "Word" | "WORD":
            syllables = range(rng.randint(1, 4))
            word = "".join(
                rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
            )
            return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[name]
        case "user":
            return _fill_template(
                "<{word}|{Word}><||.{word}|_{word}|-{word}|##|.##>", rng
            )
        case "host":
            return _fill_template("<||{word}.|{word}#.>{word}.{domain}", rng)
        case "domain":
            return _fill_template("<com|org|net|edu|io|de|fr>", rng)
        case "octet":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "hex":
            return f"{rng.randrange(0x10, 0x10000):x}"
        case "key":
            alphabet = rng.choice((digits + "abcdef", digits + ascii_letters))
            return "".join(
                rng.choices(alphabet, k=rng.choice((19, 31, 39)))
            ) + rng.choice(digits)
        case _:
            return _generate_card_number(rng, is_valid=name == "card")


def _generate_card_number(rng: Random, is_valid: bool) -> str:
    payload = [rng.randrange(10) for _ in range(15)]
    checksum = -(
        sum(sum(divmod(2 * digit, 10)) for digit in payload[::2]) + sum(payload[1::2])
    )
    number = "".join(
        map(str, [*payload, (checksum + (0 if is_valid else rng.randint(1, 9))) % 10])
    )
    return rng.choice(("", "", " ", "-", ".")).join(re.findall("....", number))
