"""PII kind definitions: the patterns that find candidate spans and the rules labellers use to vote on them.

Patterns are possessive and only match from the start of a run, so they take linear time and avoid stack overflows
on very long words or numbers. Conditions are Spark SQL expressions over the matched ``value``.
"""

from dataclasses import dataclass

from ironferry.functions.arrays import let
from ironferry.functions.text import matches
from ironferry.llm.label_model import Accuracy
from ironferry.sql import quote, quote_all

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    adam alejandro alexander alice amanda andrea andreas andrew anna anne anthony antonio barbara brian camille carlos
    carmen catherine charles christian christine christopher claire claudia daniel david diego elena elizabeth emily
    emma eric felix francisco francois george hannah hans helen isabel isabelle jacques james jane javier jean jennifer
    jessica john jorge jose joseph juan julia julie karen katharina kevin klaus laura linda lisa louis lucas luis lukas
    manuel maria marie mark martin mary matthew michael michel miguel monika nancy nathalie nicolas olivia pablo
    patricia paul pedro peter philippe pierre richard robert sabine sandra sarah sophie stefan steven susan thomas
    ursula william wolfgang""".split()
FAMILY_NAMES = """
    adams allen anderson baker bauer becker bernard brown campbell clark davis diaz doe dubois dupont durand evans
    fernandez fischer garcia gomez gonzalez harris hernandez hoffmann jackson johnson jones klein koch laurent lee
    lefebvre leroy lewis lopez martin martinez meyer miller mitchell moore moreau moreno müller nelson nguyen perez
    petit ramirez richter roberts robinson rodriguez ruiz sanchez schmidt schneider schulz scott smith taylor thompson
    torres wagner walker weber white williams wilson wright""".split()
# Common top-level domains, and the IBAN prefixes of large European countries.
TOP_LEVEL_DOMAINS = (
    "at be ca ch co com de edu es eu fr gov info io it net nl org uk us".split()
)
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
# Access key prefixes used by well-known services.
KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way".split()
)
# Honorifics that directly precede a person's name.
TITLES = (
    "dr dra frau herr madame mme monsieur mr mrs ms prof professor señor señora sr sra"
)
# Context words indicating that the following number or code is not PII.
NEGATIVE_CUES = "build checksum commit digest hash invoice isbn md5 order release revision sha sha1 sha256 sku version"

# Labellers in vote array order, with their prior accuracies.
LABELLERS = {
    "regex_form": Accuracy(0.95, 0.5),
    "regex_boundary": Accuracy(0.97, 0.3),
    "gazetteer_head": Accuracy(0.7, 0.95),
    "gazetteer_tail": Accuracy(0.7, 0.95),
    "context": Accuracy(0.8, 0.97),
}


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidate spans must match ``pattern`` and satisfy ``valid``. ``hint`` is a cheap prefilter that must hold for
    every text containing such a span.

    ``form``, ``head`` and ``tail`` are votes: true is positive, false is negative and null abstains. The context vote
    is positive if one of the ``cues`` appears shortly before the span or ``is_cued`` holds. Otherwise, it is negative
    if ``needs_cue`` holds. Spans of a ``base`` kind are reported regardless of their votes.
    """

    name: str
    pattern: str
    hint: str = "has_digit"
    valid: str = "true"
    base: bool = False
    form: str = "true"
    head: str = "NULL"
    tail: str = "NULL"
    cues: str = ""
    is_cued: str = "false"
    needs_cue: bool | str = False


def _is_in(expression: str, values: list[str]) -> str:
    return f"{expression} IN ({quote_all(values)})"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return f"regexp_count(value, '[0-9]') BETWEEN {min_digits} AND {max_digits}"


def _passes_luhn_checksum(min_digits: int, max_digits: int) -> str:
    digits = "reverse(regexp_extract_all(value, '[0-9]', 0))"
    weighted = f"transform({digits}, (digit, i) -> IF(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5')))"
    return f"IF({_digit_count_between(min_digits, max_digits)}, aggregate({weighted}, 0, (total, n) -> total + n) % 10 = 0, false)"


def _passes_iban_checksum() -> str:
    chars = "regexp_extract_all(substring(value, 5) || left(value, 4), '[0-9A-Z]', 0)"
    mod97_step = "(rest * IF(letter < 'A', 10, 100) + int(conv(letter, 36, 10))) % 97"
    return f"aggregate({chars}, 0, (rest, letter) -> {mod97_step}) = 1"


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_CARD_CUES = "amex card carte karte kreditkarte mastercard tarjeta visa"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_NAME_PARTS = "split(lower(value), ' ')"
_HAS_GIVEN_NAME = (
    f"exists(slice({_NAME_PARTS}, 1, 2), part -> {_is_in('part', GIVEN_NAMES)})"
)
_HAS_FAMILY_NAME = _is_in("lower(substring_index(value, ' ', -1))", FAMILY_NAMES)
_TITLE_PREFIX_PATTERN = rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES.split())})\.?|name is) \z"
_HAS_TITLE = f"(rlike(before, {quote(_TITLE_PREFIX_PATTERN)}) OR {_is_in(f'{_NAME_PARTS}[0]', TITLES.split())})"
# Card numbers with a major issuer prefix and a standard digit grouping.
_CARD_PATTERN = (
    r"(?=[3-6]|2[2-7])(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,19})(?!\d)"
)
_LAST_WORD = "lower(regexp_extract(value, '(?<![A-Za-z])[A-Za-z]++$', 0))"
_HAS_KNOWN_TLD = f"nullif({_is_in(_LAST_WORD, TOP_LEVEL_DOMAINS)}, false)"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
        base=True,
        tail=_HAS_KNOWN_TLD,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid=matches("value", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        base=True,
        cues="address client host ip server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=_passes_luhn_checksum(16, 19),
        base=True,
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=_digit_count_between(8, 15),
        base=True,
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "maskedmail",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(](?:at|AT)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]++)++",
        hint=" OR ".join(
            f"contains(text, '{marker}')" for marker in ("[at]", "(at)", "[AT]", "(AT)")
        ),
        tail=_HAS_KNOWN_TLD,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "localphone",
        r"(?<![\d+(])(?<!\d[ .-])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
        r"|0\d{1,4}(?:[ /.-]\d{2,8}){1,4})(?!\d)",
        valid=_digit_count_between(9, 12),
        cues=_PHONE_CUES,
        needs_cue=True,
    ),
    PiiKind(
        "shortcard",
        r"(?<!\+)[0-9](?:[ -]?[0-9])++",
        valid=_passes_luhn_checksum(13, 15),
        cues=_CARD_CUES,
        needs_cue=True,
    ),
    PiiKind(
        "innercard",
        rf"(?<!\d)(?:(?<=\d[ -]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[ -]\d))",
        valid=_passes_luhn_checksum(15, 19),
        head="true",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "ssn",
        r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
        form="NOT rlike(value, '^(000|666|9)|-00-|-0000')",
        cues="security social ssn taxpayer",
        needs_cue=True,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        valid=_passes_iban_checksum(),
        head=_is_in("left(value, 2)", IBAN_COUNTRIES),
        cues="account bank compte cuenta iban konto",
    ),
    PiiKind(
        "birthdate",
        r"(?<![\d./-])(?:\d{1,2}[./]\d{1,2}[./](?:19|20)\d\d|(?:19|20)\d\d-[01]\d-[0-3]\d)(?!\d)",
        form="NULL",
        cues="birth birthday born dob geboren nacida nacido née",
        needs_cue=True,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        valid="rlike(value, '[0-9]') AND rlike(value, '[A-Za-z]')",
        form="regexp_count(value, '[0-9]+') >= 3",
        head=f"nullif(rlike(value, {quote('^(' + '|'.join(KEY_PREFIXES) + ')')}), false)",
        cues="apikey authorization bearer credential key passwd password secret token",
        needs_cue=True,
    ),
    PiiKind(
        "address",
        rf"(?<!\d)\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?:{'|'.join(STREET_WORDS)})\b",
        tail="true",
        cues="address deliver lives living resides ship",
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
        hint="true",
        form=let(
            "parts",
            _NAME_PARTS,
            "size(parts) <= 4 AND size(array_distinct(parts)) = size(parts)",
        ),
        head=f"IF({_HAS_GIVEN_NAME}, true, nullif({_HAS_TITLE}, true))",
        tail=f"IF({_HAS_FAMILY_NAME}, true, nullif({_HAS_TITLE}, true))",
        cues=f"author contact customer dear name patient signed {TITLES}",
        is_cued=_HAS_TITLE,
        needs_cue=f"NOT ({_HAS_GIVEN_NAME} AND {_HAS_FAMILY_NAME})",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)


def _has_preceding_cue(cues: str) -> str:
    pattern = rf"(?<!\p{{L}})(?:{'|'.join(cues.split())})(?!\p{{L}})"
    return f"rlike(before, {quote(pattern)})"


def votes(kind: PiiKind) -> str:
    """Build SQL for the ``LABELLERS`` votes on ``value``, given its context ``before`` (lowercased) and ``after``."""
    boundary = r"NOT (rlike(before, r'[\w/]\z') OR rlike(after, r'\A[\w/]'))"
    context = f"""CASE WHEN {_has_preceding_cue(kind.cues)} OR {kind.is_cued} THEN true
                       WHEN {kind.needs_cue} OR {_has_preceding_cue(NEGATIVE_CUES)} THEN false END"""
    predicates = (kind.form, boundary, kind.head, kind.tail, context)
    return f"array({', '.join(f'coalesce(2 * int({predicate}) - 1, 0)' for predicate in predicates)})"
