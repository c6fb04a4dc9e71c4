"""Chat templates as column expressions for formatting, escaping and parsing conversation turns."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `start`, followed by each turn wrapped in opening and closing markers.

    `markers` maps roles to their dedicated (opening, closing) pair. Any other role is written by name, in the
    form `named_opening`, role, `after_name`, text, `named_closing`.

    Each marker, stripped of surrounding whitespace, is a control string. When a text or role contains one, its
    first character is escaped as a character reference such as `&#60;`, as is the `&` of any `&#`.
    Escaping prevents turn injection, is reversible, and leaves all other text unchanged.
    """

    start: str
    named_opening: str
    after_name: str
    named_closing: str
    markers: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        openings = self._openings()
        closings = self._closings()
        if len({opening.strip() for opening in openings}) < len(openings):
            raise ValueError("Each role needs an opening marker of its own.")
        if not (
            self.after_name
            and self.named_opening.strip()
            and all(map(str.strip, closings))
        ):
            raise ValueError(
                "Only the start and one role's opening marker may be blank."
            )
        if any(
            set(control) & set("&#;") or control[0].isdigit()
            for control in self._role_controls()
        ):
            raise ValueError(
                "A marker may not start with a digit or contain &, # or ;, of which escapes are made."
            )

    def opening(self, role: Column) -> Column:
        escaped_role = _escape(role, self._role_controls())
        return self._by_role(
            role,
            0,
            F.concat(F.lit(self.named_opening), escaped_role, F.lit(self.after_name)),
        )

    def closing(self, role: Column) -> Column:
        return self._by_role(role, 1, F.lit(self.named_closing))

    def escape(self, text: Column) -> Column:
        return _escape(text, self._controls())

    def unescape(self, text: Column) -> Column:
        return _unescape(text, self._controls())

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation into an array of structs with each turn's `role` and original `text`."""
        closing_pattern = "|".join(
            map(_escape_regex, sorted(set(self._closings()), key=len, reverse=True))
        )
        body = F.substr(rendered, F.lit(len(self.start) + 1))
        return F.transform(
            F.regexp_extract_all(body, F.lit(f"(?s)(.*?)(?:{closing_pattern})")),
            self._parse_turn,
        )

    def _parse_turn(self, turn: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def strip_opening(opening: str) -> Column:
            return F.substr(turn, F.lit(len(opening) + 1))

        name_and_text = F.split(
            strip_opening(self.named_opening), _escape_regex(self.after_name), 2
        )
        named_turn = build_turn(
            _unescape(name_and_text[0], self._role_controls()), F.get(name_and_text, 1)
        )
        turn_by_opening = {
            opening: build_turn(F.lit(role), strip_opening(opening))
            for role, (opening, _) in self.markers.items()
        }
        turn_by_opening[self.named_opening] = named_turn
        longest_first = sorted(turn_by_opening, key=len, reverse=True)
        return F.coalesce(
            *(
                F.when(turn.startswith(opening), turn_by_opening[opening])
                for opening in longest_first
            )
        )

    def _by_role(self, role: Column, marker_index: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(role == name, pair[marker_index])
                for name, pair in self.markers.items()
            ),
            default,
        )

    def _openings(self) -> list[str]:
        return [self.named_opening, *(opening for opening, _ in self.markers.values())]

    def _closings(self) -> list[str]:
        return [self.named_closing, *(closing for _, closing in self.markers.values())]

    def _controls(self) -> list[str]:
        return sorted(
            {
                marker.strip()
                for marker in (self.start, *self._openings(), *self._closings())
            }
            - {""}
        )

    def _role_controls(self) -> list[str]:
        return [*self._controls(), self.after_name]


INSTRUCT = ChatTemplate(
    start="<s>",
    named_opening="[ROLE]",
    after_name="[TEXT]",
    named_closing="[/TEXT]",
    markers={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
        "tool": ("[TOOL_RESULTS]", "[/TOOL_RESULTS]"),
    },
)
CHATML = ChatTemplate(
    start="",
    named_opening="<|im_start|>",
    after_name="\n",
    named_closing="<|im_end|>\n",
)


def _escape(text: Column, controls: Iterable[str]) -> Column:
    suffixes_by_char = defaultdict(list)
    for control in (_ESCAPE_PREFIX, *controls):
        suffixes_by_char[control[0]].append(_escape_regex(control[1:]))
    for first_char, suffixes in suffixes_by_char.items():
        text = F.regexp_replace(
            text,
            f"{_escape_regex(first_char)}(?={'|'.join(suffixes)})",
            _to_character_reference(first_char),
        )
    return text


def _unescape(text: Column, controls: Iterable[str]) -> Column:
    for first_char in dict.fromkeys(
        control[0] for control in (*controls, _ESCAPE_PREFIX)
    ):
        text = F.replace(
            text, F.lit(_to_character_reference(first_char)), F.lit(first_char)
        )
    return text


def _to_character_reference(character: str) -> str:
    return f"{_ESCAPE_PREFIX}{ord(character)};"


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches `text` literally."""
    return "".join(
        character if character.isalnum() else f"\\x{{{ord(character):x}}}"
        for character in text
    )
