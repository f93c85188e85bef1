"""Generate synthetic labelled training texts from templates, for users without labelled data.

Every value is random. In a template, `#` is any digit, `N` a digit from 2 to 9, `H` a hexadecimal
digit, `X` a letter from a to f in either case, `~` a letter, and a final `L` the Luhn check digit.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from afterclinic.llm.pii.spans import KINDS, passes_luhn
from afterclinic.llm.support.columns import let, with_fields

_PLACEHOLDERS = {
    "#": digits,
    "N": digits[2:],
    "H": digits + "abcdef",
    "X": "abcdefABCDEF",
    "~": ascii_lowercase,
}
_NEUTRAL_PREFIXES = ["", "and then ", "see ", "with ", "as in\n", "it was ", "also, "]
_SUFFIXES = ["", ".", ", thanks", " today", "\nRegards", " or so", " and more"]

# Each entry is (PII kind, prefixes, templates). The kind is None for hard negatives resembling PII.
_TEMPLATE_FAMILIES: list[tuple[str | None, list[str], list[str]]] = [
    (
        "email",
        ["Email: ", "write to ", "contact ", *_NEUTRAL_PREFIXES],
        [
            "~~~~.~~~~~@~~~~~.com",
            "~~~~~ [at] ~~~~~~ [dot] org",
            "~~~##(at)~~~~(dot)de",
            "~~~~.~~~ at ~~~~~ dot net",
            "~~~~~~ @ ~~~~.~~~.edu",
            "~~~~{at}~~~~~~.fr",
        ],
    ),
    (
        "ip",
        ["IP ", "host ", "client address: ", "login from ", *_NEUTRAL_PREFIXES],
        [
            "1##.N#.1##.#",
            "N#[.]1##[.]N#[.]1##",
            "1##.N#.#[.]N#",
            "2HHH:HHH:HHHH::HHHH:HH",
            "fe80::HHH:HHHH:HHHH",
            "2HHH:HHH::H",
            "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        ],
    ),
    (
        "card",
        ["card ", "Visa: ", "paid with ", "credit card number ", *_NEUTRAL_PREFIXES],
        [
            "4### #### #### ###L",
            "4##############L",
            "4###.####.####.###L",
            "51##/####/####/###L",
            "55##-####-####-###L",
            "37##.######.####L",
        ],
    ),
    (
        "phone",
        ["Phone: ", "call ", "call me on ", "Tel. ", "fax ", *_NEUTRAL_PREFIXES],
        [
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "(0N#) #### ####",
            "0N# #### ####",
            "0N ## ## ## ##",
            "+N# ###/#######",
        ],
    ),
    (
        "phone",
        ["Phone: ", "call ", "mobile number is ", "Telefon ", "dial "],
        ["N##N######", "N##-####", "0N##/######", "6## ### ###", "N## N## ####"],
    ),
    (
        None,
        [
            "order ",
            "invoice no. ",
            "serial: ",
            "tracking #",
            "ref ",
            "part number ",
            "id=",
        ],
        [
            "N##-N##-####",
            "N##N######",
            "0N##/######",
            "N###-####-####-####",
            "0N# #### ####",
        ],
    ),
    (
        None,
        ["on ", "from ", "total $", "version ", "call ", "paid ", *_NEUTRAL_PREFIXES],
        [
            "20##-0N-1#",
            "1#/0N/19##",
            "0N.0N.20##",
            "20##-0N-1# 1#:3#:4#",
            "19##-20##",
            "N####.##",
            "#.########",
            "0N:3#:1#",
            "N#.#.9##.N",
        ],
    ),
    (
        None,
        ["about ", "ISBN ", "pages ", "MAC ", "token ", *_NEUTRAL_PREFIXES],
        [
            "N ### ###",
            "N#.###.###",
            "N## ### ###",
            "N######",
            "1#########",
            "N##############",
            "N###############",
            "978-#-###-#####-#",
            "N##-1###",
            "# # ## # ## ##",
            "N### N### N### N###",
            "HH:HH:HH:HH:HH:HH",
            "~H0########~HH",
            "HH~#######~H",
            "0#######~~",
        ],
    ),
    (
        None,
        ["it is ", "we ", *_NEUTRAL_PREFIXES],
        ["~~~~~~ at ~~~~~~.com", "~~~ at ~~~~.~~~~~"],
    ),
    (
        None,
        ["use ", "return ", "from ", "x = ", "items[", *_NEUTRAL_PREFIXES],
        [
            "X::X",
            "XXXX::XXX",
            "XXX::XXXX",
            "XX::XXX::XX",
            "::XXX",
            "X##::XXX",
            "#::#",
            "::#",
        ],
    ),
]


def template_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text`, true `spans` and `template`, each with one PII or non-PII value."""

    def choose_random(options: Column, salt: Column | str) -> Column:
        hash_value = xxhash64(lit(seed), "id", lit(salt))
        return options[pmod(hash_value, size(options))]

    def render_template(template: Column) -> Column:
        alphabets = lit([list(alphabet) for alphabet in _PLACEHOLDERS.values()])
        alphabet_by_placeholder = map_from_arrays(lit(list(_PLACEHOLDERS)), alphabets)
        chars = transform(
            split(template, ""),
            lambda char, i: coalesce(
                choose_random(try_element_at(alphabet_by_placeholder, char), i), char
            ),
        )
        return let(array_join(chars, ""), _with_check_digit)

    families = [
        struct(
            lit(KINDS.index(kind) if kind else None).cast("int").alias("kind"),
            lit(prefixes).alias("leads"),
            lit(templates).alias("templates"),
        )
        for kind, prefixes, templates in _TEMPLATE_FAMILIES
    ]
    family_df = with_fields(
        spark.range(count), choose_random(array(families), "family")
    )
    prefix = choose_random(col("leads"), "lead")
    template = choose_random(col("templates"), "template")
    rendered_df = with_fields(
        family_df,
        struct(prefix.alias("lead"), render_template(template).alias("value")),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return rendered_df.select(
        concat("lead", "value", choose_random(lit(_SUFFIXES), "tail")).alias("text"),
        when(isnotnull("kind"), array(span)).otherwise(array()).alias("spans"),
        template.alias("template"),
    )


def _with_check_digit(value: Column) -> Column:
    candidates = transform(
        lit(list(digits)), lambda digit: regexp_replace(value, "L$", digit)
    )
    return when(value.endswith("L"), F.filter(candidates, passes_luhn)[0]).otherwise(
        value
    )
