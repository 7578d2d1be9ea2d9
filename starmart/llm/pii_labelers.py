"""PII candidate patterns and the weak-supervision labeling functions that vote on their matches.

Patterns are Java regular expressions. They are possessive and only match from the start of a run,
so they take linear time and cannot overflow the stack on any input.

A labeler is a column expression over a candidate's `kind`, its `span`, and the context `before` and
`after` it. It votes 1 for PII, -1 for non-PII, or 0 to abstain.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    substring_index,
    transform,
    when,
    zeroifnull,
)

# Matches of these kinds are always reported if they pass `is_valid`.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Gazetteers: common English, German, French and Spanish names, plus other indicator words.
_GIVEN_NAMES = (
    "adam ahmed alice ana andrea andreas andrew anna anne antonio barbara bob camille carlos "
    "carmen charles christian claire daniel david elena elizabeth emily emma francisco george "
    "hans helen isabel jacques james jane javier jean jennifer jessica john jose josé joseph "
    "juan julia karen klaus laura linda lisa lucas luis manuel maria maría marie mark martin "
    "mary matthew michael michel miguel monika nancy nicolas olivia patricia paul pedro peter "
    "petra philippe pierre richard robert sabine sarah sofia sophie stefan steven susan "
    "thomas ursula william wolfgang"
)
_FAMILY_NAMES = (
    "anderson becker bernard brown chen clark davis doe dubois durand fernández fischer garcia "
    "garcía gonzález harris hoffmann jackson johnson jones kim lee lefebvre leroy lópez martin "
    "martínez meyer miller moore moreau müller nguyen patel petit pérez rodríguez sánchez schmidt "
    "schneider schulz smith taylor thompson wagner wang weber white williams wilson"
)
_NON_PERSON_WORDS = (
    "airport avenue bank church city college company county foundation hospital hotel institute "
    "island lake license museum park public river road school street university"
)
_STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
_MAIL_DOMAINS = "com de edu es fr gmail gmx gov hotmail net org outlook uk yahoo"
_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[0478]|35|36|6011|62|65)"
_KEY_PREFIXES = r"^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"
_TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sir Sr Sra"
_SENTENCE_STARTERS = "Ask Call Contact Dear Email From Hello Hi Meet Thanks The To"

# Reported only if the classifier accepts them. At the same position, earlier patterns take priority.
FURTHER_PATTERNS = {
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "telephone": (
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}"
    ),
    "account": r"[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
    "address": (
        r"[0-9]{1,5} (?:\p{Lu}\p{Ll}{1,20} ){1,3}"
        f"(?:{_STREET_TYPES.replace(' ', '|')})"
    ),
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "mailbox": (
        r"[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[\w-]{1,63}+(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]{1,63}+){1,4}"
    ),
    "secret": r"[\w-]{20,}+",
    "name": (
        rf"(?=\p{{Lu}})(?!(?:{f'{_TITLES} {_SENTENCE_STARTERS}'.replace(' ', '|')}) )"
        r"\p{Lu}\p{Ll}{1,20}+(?: \p{Lu}\p{Ll}{1,20}+){1,2}"
    ),
}

# Context keywords that precede each PII kind, and those that precede non-personal identifiers.
_MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_CARD_CUES = "account amex card carte credit debit karte mastercard tarjeta visa"
_CUES = {
    "email": _MAIL_CUES,
    "ip": "address client host ip login",
    "card": _CARD_CUES,
    "phone": _PHONE_CUES,
    "ssn": "security ssn taxpayer",
    "telephone": _PHONE_CUES,
    "account": _CARD_CUES,
    "address": "address deliver live lives resides ship",
    "iban": "account bank compte cuenta iban konto transfer",
    "mailbox": _MAIL_CUES,
    "secret": "api_key apikey bearer key passwd password secret token",
    "name": f"{_TITLES.lower()} contact dear name named patient regards signed sincerely",
}
_NON_PII_CUES = "build checksum commit ean hash invoice isbn order part release serial sha sku tracking version"


def is_valid() -> Column:
    """Return whether a candidate passes its kind's checksum or range check; null if it has none."""
    kind = col("kind")
    span = col("span")
    digits = _extract_digits()
    n_digits = length(digits)
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(kind == "email", True)
        .when(kind == "ip", span.rlike(rf"^(?>{octet}\.){{3}}{octet}$"))
        .when(kind == "card", n_digits.between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", n_digits.between(8, 15))
        .when(kind == "ssn", ~span.rlike(r"^(?:000|666|9)|-00-|-0000"))
        .when(kind == "account", _passes_luhn(digits))
        .when(kind == "iban", _passes_mod_97(replace(span, lit(" "))))
    )


def build_labelers() -> dict[str, Column]:
    """Build the labelers: three pattern-based, two gazetteer-based and two context-based."""
    kind = col("kind")
    span = col("span")
    before = col("before")
    is_card = kind.isin("card", "account")
    is_well_formed = (
        when(kind == "email", span.rlike(r"\.[A-Za-z]{2,}$"))
        .when(kind == "phone", length(_extract_digits()).between(10, 13))
        .when(
            kind == "telephone",
            _vote_or_abstain(span.rlike(r"^(?:\([2-9]|[2-9]..[.-]|0[1-9][ .])")),
        )
        .when(
            kind == "secret",
            ~_vote_or_abstain(~(span.rlike("[0-9]") & span.rlike("[A-Za-z]"))),
        )
        .when(kind.isin("address", "mailbox"), True)
    )
    in_gazetteer = (
        when(
            kind == "name",
            _vote_or_abstain(
                _contains_keyword(substring_index(span, " ", 1), _GIVEN_NAMES)
            ),
        )
        .when(
            kind.isin("email", "mailbox"),
            _vote_or_abstain(_contains_keyword(span, _MAIL_DOMAINS)),
        )
        .when(is_card, span.rlike(_CARD_ISSUERS))
        .when(kind == "secret", _vote_or_abstain(span.rlike(_KEY_PREFIXES)))
    )
    has_family_name = when(_contains_keyword(span, _NON_PERSON_WORDS), False).when(
        _contains_keyword(substring_index(span, " ", -1), _FAMILY_NAMES), True
    )
    has_context_cue = coalesce(
        *(when(kind == k, _contains_keyword(before, cues)) for k, cues in _CUES.items())
    )
    is_embedded = before.rlike(r"(?:[\p{L}\p{N}_/]|[0-9][.,-])\z") | col("after").rlike(
        r"^(?:[\p{L}\p{N}_/]|[.,-][0-9])"
    )
    votes = {
        "checksum": is_valid(),
        "format": is_well_formed,
        "boundary": ~_vote_or_abstain(is_embedded),
        "gazetteer": in_gazetteer,
        "family_name": when(kind == "name", has_family_name),
        "cue": _vote_or_abstain(has_context_cue),
        "impersonal_cue": ~_vote_or_abstain(_contains_keyword(before, _NON_PII_CUES)),
    }
    return {name: zeroifnull(2 * vote.cast("int") - 1) for name, vote in votes.items()}


def build_features() -> dict[str, Column]:
    """Build extra classifier features for candidate properties that no labeler votes on."""
    span, before = col("span"), col("before")
    features = {
        "assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "opens_sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
        "grouped": span.rlike(r"[0-9][ -][0-9]"),
        "long": length(span) > 24,
    }
    return {name: condition.cast("int") for name, condition in features.items()}


def _vote_or_abstain(condition: Column) -> Column:
    return when(condition, True)


def _contains_keyword(text: Column, keywords: str) -> Column:
    return lower(text).rlike(
        rf"(?<!\p{{L}})(?:{keywords.replace(' ', '|')})(?!\p{{L}})"
    )


def _extract_digits() -> Column:
    return regexp_replace("span", "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(regexp_extract_all(reverse(digits), lit("."), 0), to_luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )
