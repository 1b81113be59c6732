"""PII candidate patterns and the labelers that vote on their matches.

A labeler reads a candidate's ``rule``, ``value`` and ``before``/``after`` context, and votes 1
(PII), -1 (not PII) or 0 (abstain). Patterns are possessive and match only from the start of a
character run, so they take linear time and avoid stack overflows on runs of any length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

CONTEXT_CHARS = 40


def _any_of(words: str) -> str:
    return rf"(?iu)(?<![\p{{L}}0-9])(?:{'|'.join(words.split())})(?![\p{{L}}0-9])"


# Gazetteers: common given names in English, German, French and Spanish, and street types.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena
    elizabeth emily emma francisco hans isabel james javier jean jennifer jessica john josé joseph
    juan julia jürgen karen klaus laura linda louis lucía manuel maria marie maría mary michael
    michel monika nathalie nicolas olivia patricia paul peter philippe pierre richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang
"""
_STREETS = "ave avenida avenue blvd boulevard calle court drive lane rd road rue square st street"
_ORGANISATIONS = (
    "bank company corp foundation gmbh inc licence license ltd public university"
)


class Rule(NamedTuple):
    """A candidate pattern for one kind of PII, with the patterns its labelers use.

    ``strict`` fully matches a valid value, and ``loose`` a plausible but inconclusive one.
    ``known`` is the gazetteer, and ``cues`` matches context keywords that precede a value.
    Well-formed matches of a ``base`` rule count as PII regardless of the labeler votes.
    """

    kind: str
    pattern: str
    strict: str = "(?!)"
    loose: str = "(?!)"
    known: str = "(?!)"
    cues: str = "(?!)"
    base: bool = False


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAIL_CUES = _any_of("e-?mail mail contact write correo courriel")
_MAIL_DOMAINS = _any_of("com org net edu gov de fr es uk io") + "$"
_PHONE_CUES = _any_of("phone tel call mobile cell fax telefon teléfono téléphone")

RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        strict=".*",
        known=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
        base=True,
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        strict=rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}",
        cues=_any_of("ip host client address login"),
        base=True,
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        strict="[0-9](?:[ -]?[0-9]){12,18}",
        known="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)[ 0-9-]{12}",
        cues=_any_of("card visa mastercard amex kreditkarte carte tarjeta"),
        base=True,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        strict="(?:[^0-9]*+[0-9]){9,15}",
        known=r"^\+(?:1|33|34|41|43|44|49|52|61|81|86|91)",
        cues=_PHONE_CUES,
        base=True,
    ),
    Rule(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        strict=".*",
        known=_MAIL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    Rule(
        "phone",
        r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        strict=r"(?:\([2-9]..\) ?|[2-9]..[.-])[2-9]..[.-]....",
        loose=".*",
        cues=_PHONE_CUES,
    ),
    Rule(
        "national_id",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        strict="(?!000|666|9)...-(?!00)..-(?!0000)....",
        cues=_any_of("ssn social security taxpayer"),
    ),
    Rule(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}"
        r"(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        strict=".{15,}",
        cues=_any_of("iban account konto compte cuenta"),
    ),
    Rule(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        loose=".*",
        cues=_any_of(
            "born birth birthday dob geboren née? naissance nacid[oa] nacimiento"
        ),
    ),
    Rule(
        "address",
        r"(?<![0-9.,])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        loose=".*",
        known=_any_of(_STREETS),
        cues=_any_of("address lives? resides? adresse wohnt habite dirección"),
    ),
    Rule(
        "secret",
        r"(?<!\w)(?=\w{12})(?:AKIA|(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z]))\w++",
        strict="AKIA[0-9A-Z]{16}|gh[opsu]_.{36}",
        loose=".*",
        known="^(?:AKIA|AIza|gh[opsu]_|[rs]k_live_)",
        cues=_any_of("password passwd pwd passwort secret token key bearer")
        + r"\W*(?:is )?$",
    ),
    Rule(
        "name",
        r"\p{Lu}(?<![\p{L}0-9].)\p{Ll}++(?<!Dear|Contact|Mrs?|Ms|Dr|Herr|Frau)"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        loose=".*",
        known="^" + _any_of(_GIVEN_NAMES),
        cues=_any_of(r"mrs? ms dr prof herr frau mme sra? dear name(?:\sis)?")
        + r"[.:]? $",
    ),
)

_PLACEHOLDER = (
    r"(?i)x{4}|^[0 .-]+$|123[ .-]?45[ .-]?6[ .-]?789|changeme|placeholder|^your"
)
_NEGATIVE_CUES = (
    _any_of("version release build isbn order invoice serial commit sha256") + r"\W*$"
)


def is_base() -> Column:
    """Return whether the candidate is a well-formed match of a base rule."""
    is_base_rule = col("rule").isin(
        [index for index, rule in enumerate(RULES) if rule.base]
    )
    return is_base_rule & _is_well_formed()


def labeler_votes() -> dict[str, Column]:
    """Return the vote columns, keyed by labeler name."""
    well_formed = _is_well_formed()
    malformed = ~well_formed & ~_matches_rule_pattern("value", "loose", whole=True)
    is_embedded = col("before").rlike(r"(?:\w|[0-9][./-])\z") | col("after").rlike(
        r"^[./-][0-9]"
    )
    return {
        "format": _vote(
            well_formed, against=malformed | col("value").rlike(_PLACEHOLDER)
        ),
        "checksum": _checksum_vote(),
        "gazetteer": _vote(
            _matches_rule_pattern("value", "known"),
            col("value").rlike(_any_of(_ORGANISATIONS)),
        ),
        "cue": _vote(
            _matches_rule_pattern("before", "cues"),
            against=col("before").rlike(_NEGATIVE_CUES),
        ),
        "boundary": _vote(lit(False), against=is_embedded),
    }


def kind_of(rule: Column) -> Column:
    """Look up the PII kind for a rule index."""
    return lit([r.kind for r in RULES])[rule]


def _is_well_formed() -> Column:
    return _matches_rule_pattern("value", "strict", whole=True) & (
        _checksum_vote() >= 0
    )


def _vote(in_favour: Column, against: Column) -> Column:
    return when(against, -1).when(in_favour, 1).otherwise(0)


def _matches_rule_pattern(column: str, field: str, whole: bool = False) -> Column:
    """Match a column against the ``field`` pattern of the candidate's rule."""
    patterns = (getattr(rule, field) for rule in RULES)
    matches = (
        col(column).rlike(f"^(?:{pattern})$" if whole else pattern)
        for pattern in patterns
    )
    return coalesce(
        *(when(col("rule") == i, matched) for i, matched in enumerate(matches))
    )


def _checksum_vote() -> Column:
    """Vote using the Luhn checksum for card numbers and the mod-97 checksum for IBANs."""
    compact = translate("value", " -", "")

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return when(index % 2 == 1, doubled).otherwise(digit.cast("int"))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    terms = transform(split(reverse(compact), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    rotated = split(regexp_replace(compact, "^(.{4})(.*)", "$2$1"), "")
    passes_mod97 = aggregate(rotated, lit(0), update_mod97) == 1
    kind = kind_of(col("rule"))
    is_valid = when((kind == "card") & length(compact).between(13, 19), passes_luhn)
    return coalesce(
        2 * is_valid.when(kind == "iban", passes_mod97).cast("int") - 1, lit(0)
    )
