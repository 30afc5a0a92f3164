"""Personal data in texts: patterns propose spans, checksums confirm them and nearby words weigh in.

Everything here is a column expression.  Patterns never look at a character twice (possessive
repeats, and starts only where a run begins), so that long runs of digits or letters stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40  # characters on either side
WEIGHT = 0.3  # of a word that speaks for or against a find
BLOCK = 64


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _small_parts(found: Column) -> Column:
    """Four numbers of at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return found.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _mod_97(found: Column) -> Column:
    """The check of account numbers: country and check digits go last, A counts 10, B 11, and so on."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    code = lambda c: F.ascii(c) - F.when(c <= "9", 48).otherwise(55)
    rest = F.aggregate(turned, F.lit(0), lambda sum_, c: (sum_ * F.when(c <= "9", 10).otherwise(100) + code(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  Confirmed finds are kept if their score reaches ``least``."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    least: float
    nearby: str  # words that speak for it


CARD_WORDS = "card|visa|mastercard|karte|carte|tarjeta"
PHONE_WORDS = "phone|tel|telefon|telefono|teléfono|téléphone|call|mobile|mobil|fax"
AGAINST = r"(?iu)\b(?:version|order|invoice|isbn|serial|example|bestellnummer|rechnung|commande|pedido)\b"
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), 0.9, 0, "mail|email|e-mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _small_parts, 0.6, 0, "ip|address|adresse|host|server|client|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _luhn, 0.7, 0, CARD_WORDS),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: F.length(_digits(found)).between(10, 15), 0.7, 0, PHONE_WORDS),
    # A card number directly beside another number, where the pattern above takes both for one.
    Kind("listed_card", r"(?<=[0-9][ -])[0-9]{14,19}+(?![0-9])|(?<![0-9])[0-9]{14,19}+(?=[ -][0-9])", _luhn, 0.6, 0.5, CARD_WORDS),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod_97, 0.8, 0.5,
         "iban|account|bank|konto|compte|cuenta"),
    # Without a country code, a number is a telephone's only if words say so.
    Kind("local_phone", r"(?<![0-9+().-])(?<!\+[0-9]{1,3} )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9-])",
         lambda found: F.length(_digits(found)).between(8, 14), 0.3, 0.5, PHONE_WORDS),
)


def _scan(numbers: Column) -> Column:
    """Running sums of a short array."""
    return F.aggregate(numbers, F.array().cast("array<int>"), lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n)))


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), result), 0)


def running_sums(numbers: Column) -> Column:
    """Running sums of an array, block by block, so that long arrays aren't copied for each element."""
    starts = lambda all_: F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK))
    blocks = _with(numbers, lambda all_: F.transform(starts(all_), lambda i: _scan(F.slice(all_, i, BLOCK))))
    before = lambda sums: F.concat(F.array(F.lit(0)), _scan(F.transform(F.slice(sums, 1, F.size(sums) - 1), lambda b: F.element_at(b, -1))))
    return _with(blocks, lambda sums: F.flatten(F.zip_with(sums, before(sums), lambda b, n: F.transform(b, lambda m: m + n))))


def _spans(kind: Kind, found: Column, gaps: Column) -> Column:
    """Confirmed finds of a kind with their places, from all matches and the texts between them."""
    many = F.size(found)
    ends = running_sums(F.zip_with(F.slice(gaps, 1, many), found, lambda gap, match: F.length(gap) + F.length(match)))
    # Arrays are zipped, not looked up: a lambda would work them out again for each element.
    around = F.zip_with(F.slice(gaps, 1, many), F.slice(gaps, 2, many), lambda a, b: F.concat(F.right(a, F.lit(CONTEXT)), F.lit("\n"), F.left(b, F.lit(CONTEXT))))

    def span(x: Column) -> Column:
        score = (F.lit(kind.score) + F.when(x["around"].rlike(rf"(?iu)\b(?:{kind.nearby})\b"), WEIGHT).otherwise(0)
                 - F.when(x["around"].rlike(AGAINST), WEIGHT).otherwise(0))
        return F.struct((x["end"] - F.length(x["text"])).alias("start"), F.lit(KINDS.index(kind)).alias("place"), x["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), x["text"].alias("text"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(score, 2))).alias("score"))

    found = F.arrays_zip(found.alias("text"), ends.alias("end"), around.alias("around"))
    return F.filter(F.transform(found, span), lambda s: (s["score"] >= kind.least) & kind.confirmed(s["text"]))


def find_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Adds ``found``, the personal data of each whole text: an array of start, end (code points,
    end exclusive), kind, text and score (0 to 1), by start and then in the order of ``KINDS``.

    Matches of a kind never overlap; of several kinds they may.  Addresses, card numbers with a
    valid check digit and international telephone numbers are kept whatever stands around
    them; the other kinds need a score of 0.5.  Null and empty texts have none, an input column
    named found is replaced, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    kept = [f"`{c}`" for c in docs.columns if c != "found"]
    matches = F.struct(*[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS])
    rows = docs.select(F.struct(*kept).alias("row"), text.alias("text"), matches.alias("matches"))
    some = [F.when(F.size(f"matches.{k.name}") > 0, F.split("text", k.pattern, -1)).alias(k.name) for k in KINDS]
    rows = rows.select("row", "matches", F.struct(*some).alias("gaps"))
    spans = [F.when(F.size(f"matches.{k.name}") > 0, _spans(k, F.col(f"matches.{k.name}"), F.col(f"gaps.{k.name}"))) for k in KINDS]
    nothing = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,text:string,score:double>>")
    found = F.sort_array(F.concat(*[F.coalesce(s, nothing) for s in spans]))
    shown = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["text"].alias("text"), s["score"].alias("score")))
    return rows.select("row.*", shown.alias("found"))


def as_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
