"""Column expressions for rendering conversations with a chat template and parsing them back into turns."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANT = "assistant"

# The opening and closing turn markers for each role.
_DEFAULT_ROLE_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""The markers that delimit conversation turns.

    Markers inside the text are escaped: `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`.

    Attributes:
        start: The marker at the beginning of each example.
        marks: The opening and closing turn markers, by role.
        other_marks: The markers for any other role: before the role name, between name and text, and after the text.
    """

    start: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_DEFAULT_ROLE_MARKERS.copy
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self):
        if (
            ASSISTANT not in self.marks
            or len({self.start, *self._openers}) != len(self.marks) + 2
        ):
            raise ValueError(
                "The assistant needs marks, and no two kinds of turn may open with the same one."
            )
        first_chars = {marker[:1] for marker in self._controls}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self._controls
        ):
            raise ValueError(
                "A mark needs two characters, no backslash, and no character inside that starts a mark."
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._start_of_control, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._start_of_control}\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn by escaping its text and wrapping it in the role's markers."""
        opener, separator, closer = map(F.lit, self.other_marks)
        opener = F.concat(opener, self.escape(role), separator)
        for role_name, (role_opener, role_closer) in self.marks.items():
            opener = F.when(role == role_name, role_opener).otherwise(opener)
            closer = F.when(role == role_name, role_closer).otherwise(closer)
        return F.concat(opener, self.escape(text), closer)

    def parse(self, example: Column) -> Column:
        """Parse an example's text into an array of (role, text) structs. This is the inverse of `render`."""

        def parse_turn(opener: Column, parts: Column) -> Column:
            role = self.unescape(parts[0])
            for role_name, (role_opener, _) in self.marks.items():
                role = F.when(opener == role_opener, role_name).otherwise(role)
            return F.struct(
                role.alias("role"), self.unescape(F.element_at(parts, -2)).alias("text")
            )

        openers = F.regexp_extract_all(
            example, F.lit(_build_alternation_regex(self._openers)), 0
        )
        bodies = F.filter(
            F.split(example, _build_alternation_regex(self._openers)),
            lambda _, index: index > 0,
        )
        return F.zip_with(
            openers,
            F.transform(
                bodies,
                lambda body: F.split(body, _build_alternation_regex(self._controls)),
            ),
            parse_turn,
        )

    @property
    def _openers(self) -> list[str]:
        return [markers[0] for markers in (*self.marks.values(), self.other_marks)]

    @property
    def _controls(self) -> list[str]:
        return [
            self.start,
            *(
                marker
                for markers in (*self.marks.values(), self.other_marks)
                for marker in markers
            ),
        ]

    @property
    def _start_of_control(self) -> str:
        """A regex matching the first character of a marker, even if backslashes separate it from the rest."""
        first_chars = "".join(
            sorted({re.escape(marker[0]) for marker in self._controls})
        )
        suffix_patterns = (
            rf"(?<={re.escape(marker[0])})\\*+{re.escape(marker[1:])}"
            for marker in self._controls
        )
        return f"([{first_chars}])(?={'|'.join(suffix_patterns)})"


DEFAULT_TEMPLATE = ChatTemplate()


def _build_alternation_regex(strings: Iterable[str]) -> str:
    first_chars = "".join(sorted({re.escape(string[0]) for string in strings}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, sorted(strings, key=len, reverse=True)))})"
