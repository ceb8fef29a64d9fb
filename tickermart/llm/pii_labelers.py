"""PII types: their candidate patterns and the regex, gazetteer and context labelers that vote on each candidate.

A labeler returns true, false or null (abstain). The patterns use possessive quantifiers and only start at
token boundaries, so a word or number of any length is matched in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Labeler = Callable[[Column], Column]

# Gazetteers (lowercase).
GIVEN_NAMES = """ahmed ali ana anna antonio carlos carmen charles claire daniel david elena elizabeth emily emma fatima
    hans isabel james jane jean jennifer john jose joseph juan julia jürgen karl laura linda luis maria marie mary
    michael mohammed olivia patricia paul peter pierre richard robert sarah sophie susan thomas wei william""".split()
FAMILY_NAMES = """anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia gonzalez
    hernandez jackson johnson jones khan kim lee lopez martin martinez meyer miller moore müller nguyen patel perez
    rodriguez sanchez schmidt schneider singh smith taylor thompson wagner wang weber williams wilson zhang""".split()
STREET_TYPES = "ave avenue blvd boulevard court drive lane rd road square st street terrace".split()
EMAIL_TLDS = "at au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us".split()
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se".split()
API_KEY_PREFIXES = "aiza akia eyj gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Capitalised words that can precede a name but are not part of it.
_NAME_PREFIX_PATTERN = "Ask|By|Call|Contact|Dear|Dr|Frau|From|Hello|Herr|Hi|Madame|Meet|Monsieur|Mr|Mrs|Ms|Prof|Thanks|The|To"
# Context words indicating that the following number or name is not PII.
_NON_PII_CUES = "article|build|checksum|commit|hash|invoice|isbn|model|order|release|section|serial|sku|ticket|tracking|version"

_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?| at )"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        hint: Cheap prefilter regex that matches every text containing a candidate.
        cues: Words that trigger a positive vote from the context labeler when they precede a candidate.
        certain: Whether the regex labeler alone decides. If so, the other votes only affect the probability.
    """

    name: str
    pattern: str
    hint: str
    regex: Labeler
    gazetteer: Labeler
    cues: str
    certain: bool = False

    def votes(self, value: Column, preceding_text: Column) -> list[Column]:
        def is_preceded_by(cues: str) -> Column:
            return preceding_text.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\n]{{0,20}}\z"
            )

        context_vote = _vote(is_preceded_by(self.cues), is_preceded_by(_NON_PII_CUES))
        return [self.regex(value), self.gazetteer(F.lower(value)), context_vote]


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, False).when(is_positive, True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_ip_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    weighted_digits = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x),
    )
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _label_by_tld(value: Column) -> Column:
    tld = F.regexp_extract(F.right(value, F.lit(8)), r"[a-z]*\z", 0)
    return _vote(tld.isin(EMAIL_TLDS), tld.isin(FILE_EXTENSIONS))


def _label_by_known_names(value: Column) -> Column:
    has_given_name = F.substring_index(value, " ", 1).isin(GIVEN_NAMES)
    has_family_name = F.substring_index(value, " ", -1).isin(FAMILY_NAMES)
    return _vote(has_given_name & has_family_name, ~has_given_name & ~has_family_name)


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        regex=lambda value: F.lit(True),
        gazetteer=_label_by_tld,
        cues="contact|correo|courriel|e-?mail|mailto|write",
        certain=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        regex=_has_valid_ip_octets,
        # Vote against unspecified addresses, loopback addresses and netmasks.
        gazetteer=lambda value: F.when(value.rlike(r"^(?:0|127|255)\."), False),
        cues="address|client|host|ip|login",
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        regex=_passes_luhn,
        # Issuer (IIN) prefixes of the major card networks.
        gazetteer=lambda value: value.rlike("^(?:4|5[1-5]|2[2-7]|35|6[0245])"),
        cues="card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        regex=lambda value: F.length(_extract_digits(value)).between(8, 15),
        # Calling codes of the most populous countries.
        gazetteer=lambda value: _vote(
            value.rlike(r"^\+(?:1|7|3[349]|4[49]|5[25]|8[16]|91)"), value.rlike(r"^\+0")
        ),
        cues="call|fax|mobile|phone|tel|telefon|téléphone|teléfono",
        certain=True,
    ),
    PiiType(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        hint=r"dot[ \])]",
        regex=lambda value: F.when(value.rlike(r"[\[(]"), True),
        gazetteer=_label_by_tld,
        cues="contact|correo|courriel|e-?mail|reach|write",
    ),
    PiiType(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        hint="[0-9]",
        regex=lambda value: (F.regexp_count(value, F.lit("::")) == 1)
        | (F.regexp_count(value, F.lit(":+")) == 7),
        # Public addresses start with 2 or 3.
        gazetteer=lambda value: value.rlike("^[23]"),
        cues="address|client|host|ip|ipv6|login",
    ),
    PiiType(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-]|[ .][0-9])",
        hint="[0-9]",
        regex=lambda value: F.when(
            value.rlike(r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\z"), True
        ),
        # Vote for a trunk prefix and against a North American toll-free code.
        gazetteer=lambda value: _vote(
            value.rlike(r"^\(?0[1-9]"), value.rlike(r"^\(?8(?:00|33|44|55|66|77|88)")
        ),
        cues="call|fax|mobile|phone|tel|telefon|téléphone|teléfono",
    ),
    PiiType(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]",
        regex=lambda value: ~value.rlike("^000|-00-|0000"),
        # Vote against SSN area numbers that are never issued.
        gazetteer=lambda value: F.when(value.rlike("^(?:666|9)"), False),
        cues="social security|ssn|taxpayer",
    ),
    PiiType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        hint="[0-9]",
        regex=_passes_iban_check,
        gazetteer=lambda value: F.left(value, F.lit(2)).isin(IBAN_COUNTRIES),
        cues="account|compte|cuenta|iban|konto|transfer",
    ),
    PiiType(
        "credential",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        hint="[0-9]",
        # Letters and digits alternate often in random keys, but rarely in names or numbers.
        regex=lambda value: F.regexp_count(value, F.lit("[0-9][A-Za-z]")) >= 2,
        gazetteer=lambda value: F.when(
            value.rlike(f"^(?:{'|'.join(API_KEY_PREFIXES)})"), True
        ),
        cues="apikey|authorization|bearer|key|passwd|password|secret|token",
    ),
    PiiType(
        "address",
        r"(?<![\w.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        hint="[0-9]",
        # A number that looks like a year is rarely a house number.
        regex=lambda value: F.when(value.rlike("^(?:19|20)[0-9]{2} "), False),
        gazetteer=lambda value: F.substring_index(value, " ", -1).isin(STREET_TYPES),
        cues="address|deliver|lives|resides|ship",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_NAME_PREFIX_PATTERN}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        hint=r"\p{Ll} \p{Lu}",
        # Vote against a repeated first word.
        regex=lambda value: F.when(value.rlike(r"^(\S++) \1(?!\S)"), False),
        gazetteer=_label_by_known_names,
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|regards|señora?|signed|sincerely",
    ),
)
