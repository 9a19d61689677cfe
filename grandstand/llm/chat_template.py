"""Chat template formatting and parsing. A turn is rendered as `<|role|>`, a newline, the text,
`</s>` and a newline.

Special tokens in roles and texts, including those of other common templates, are escaped by
replacing their first character with an entity. `&` is escaped only where it starts such an entity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# (character, entity, lookahead pattern). The ampersand comes first to avoid double escaping.
ESCAPES = (
    ("&", "&amp;", "amp;|lt;|#124;|#91;"),
    ("<", "&lt;", r"\||/?s>|</?SYS>>"),
    ("|", "&#124;", ">"),
    ("[", "&#91;", r"/?INST\]"),
)


def escape(text: Column) -> Column:
    for character, entity, lookahead in ESCAPES:
        text = F.regexp_replace(text, rf"\{character}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    for character, entity, _ in reversed(ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def turn_header(role: Column) -> Column:
    return F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into an array of turns with unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        rest = F.substr(turn, F.lit(len(ROLE_OPEN) + 1))
        role_end = F.instr(rest, ROLE_CLOSE)
        role = F.left(rest, role_end - 1)
        text = F.substr(rest, role_end + len(ROLE_CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
