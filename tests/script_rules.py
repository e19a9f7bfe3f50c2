"""Slow, cursor-based reference implementation of the SQL script rules, used to verify the library's regexes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

from shardshift.functions.scripts import (
    PRIVILEGED_FUNCTIONS,
    RESTORE_HELPERS,
    STATEMENT_VERBS,
)
from shardshift.functions.text import WHITE_SPACE

QualifiedName = tuple[str, str]


def is_word(char: str) -> bool:
    return char.isalnum() or char == "_"


class Cursor:
    """Text scanner. Matching methods advance and return a truthy value, or return a falsy value without advancing."""

    def __init__(self, text: str, at: int = 0):
        self.text, self.at = text, at

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def run(self, predicate: Callable[[str], bool]) -> str:
        start = self.at
        while self.peek() and predicate(self.peek()):
            self.at += 1
        return self.text[start : self.at]

    def take(self, pattern: str) -> bool:
        """Consume ``pattern`` case-insensitively and return whether it matched.

        A space matches required whitespace, ``~`` matches optional whitespace, and ``<`` and ``>`` match the start
        and end of a word.
        """
        start = self.at
        if not all(map(self._take_symbol, pattern)):
            self.at = start
            return False
        return True

    def quoted(self, quote: str = '"') -> str:
        start = self.at
        close_pos = self.text.find(quote, self.at + 1)
        if self.peek() == quote and close_pos > 0:
            self.at = close_pos + 1
        return self.text[start : self.at]

    def _take_symbol(self, symbol: str) -> bool:
        if symbol in " ~":
            return bool(self.run(WHITE_SPACE.__contains__)) or symbol == "~"
        if symbol in "<>":
            return not is_word(
                self.peek()
                if symbol == ">"
                else self.text[max(self.at - 1, 0) : self.at]
            )
        self.at += 1
        return self.text[self.at - 1 : self.at].lower() == symbol.lower()


def find_occurrences(text: str, pattern: str) -> Iterator[tuple[int, Cursor]]:
    """Yield the start offset of each match of ``pattern`` and a cursor positioned just after the match."""
    first_char = pattern.lstrip("<")[0].lower()
    for start, char in enumerate(text):
        if char.lower() == first_char and (cursor := Cursor(text, start)).take(pattern):
            yield start, cursor


def holds(text: str, *patterns: str) -> bool:
    return any(any(find_occurrences(text, pattern)) for pattern in patterns)


def starts(text: str, *patterns: str) -> bool:
    return any(Cursor(text).take(pattern) for pattern in patterns)


def apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    for start, end, replacement in sorted(edits, reverse=True):
        text = text[:start] + replacement + text[end:]
    return text


def squeeze(text: str) -> str:
    return "".join(char for char in text if char not in WHITE_SPACE)


def drop_restore_blocks(text: str) -> tuple[str, int, int]:
    blocks = []
    for start, cursor in find_occurrences(text, "DO $$"):
        close_pos = text.find("$$;", cursor.at)
        if close_pos >= 0 and start >= (blocks[-1][1] if blocks else 0):
            blocks.append((start, close_pos + 3, ""))
    restore_blocks = [
        b
        for b in blocks
        if any(
            is_word(match_end.peek())
            for _, match_end in find_occurrences(text[b[0] : b[1]], "<yb_")
        )
    ]
    return (
        apply_edits(text, restore_blocks),
        len(restore_blocks),
        len(blocks) - len(restore_blocks),
    )


def is_forbidden(text: str) -> bool:
    mentioned_functions = [
        name for name in PRIVILEGED_FUNCTIONS if name in text.lower()
    ]
    return any(helper in text.lower() for helper in RESTORE_HELPERS) or holds(
        text, *(f"{name}~(" for name in mentioned_functions)
    )


def drop_noise_lines(text: str) -> tuple[str, int]:
    text = drop_restore_blocks(text)[0]
    lines = _split_at(text, [pos + 1 for pos, char in enumerate(text) if char == "\n"])
    retained_lines = [
        line
        for line in lines
        if not starts(
            line, "~--", "~\\", "~SET yb_", "~SET SESSION yb_", "~SET LOCAL yb_"
        )
        and not (starts(line, "~SELECT ") and holds(line, "set_config~(~'yb_"))
        and not is_forbidden(line)
    ]
    return "".join(retained_lines), len(lines) - len(retained_lines)


def drop_views(text: str) -> tuple[str, int]:
    prefixes = tuple(
        verb + space for verb in ("CREATE", "ALTER") for space in WHITE_SPACE
    )
    sections = _split_at(
        text,
        [
            pos + 1
            for pos, char in enumerate(text)
            if char == "\n" and text.startswith(prefixes, pos + 1)
        ],
    )
    view_patterns = [
        f"~{verb} {modifier}VIEW>"
        for verb in ("CREATE", "ALTER")
        for modifier in ("", "OR REPLACE ")
    ]
    non_view_sections = [
        section for section in sections if not starts(section, *view_patterns)
    ]
    return "".join(filter(squeeze, non_view_sections)), len(sections) - len(
        non_view_sections
    )


def extract_runnable_statements(text: str | None, keep_views: bool) -> list[str]:
    text = drop_noise_lines((text or "") if keep_views else drop_views(text or "")[0])[
        0
    ]
    quote_counts = accumulate(char == "'" for char in text)
    fragments = _split_at(
        text,
        [
            pos + 1
            for pos, (char, count) in enumerate(zip(text, quote_counts))
            if char == ";" and count % 2 == 0
        ],
    )
    statements = [
        fragment.strip(WHITE_SPACE).removesuffix(";") + ";" for fragment in fragments
    ]
    return [
        statement
        for statement in statements
        if first_word(statement) in STATEMENT_VERBS and not is_forbidden(statement)
    ]


def first_word(statement: str) -> str:
    return Cursor(statement).run(is_word).upper()


def parse_name_after(
    statement: str, prefixes: list[str], modifiers: list[str]
) -> QualifiedName | None:
    _, cursor = min(
        (match for prefix in prefixes for match in find_occurrences(statement, prefix)),
        default=(0, Cursor("")),
    )
    for modifier in modifiers:
        cursor.take(modifier)

    def parse_identifier() -> str:
        is_unquoted = (
            cursor.peek().isascii()
            and is_word(cursor.peek())
            and not cursor.peek().isdigit()
        )
        return (
            cursor.run(lambda char: is_word(char) or char == "$")
            if is_unquoted
            else cursor.quoted()[1:-1]
        )

    qualified_name = parse_identifier(), cursor.take("~.~") and parse_identifier()
    return qualified_name if all(qualified_name) else None


def resolve_owner_table(
    statement: str, objects: list[QualifiedName]
) -> tuple[str, QualifiedName | None]:
    mentioned_objects = [
        (schema, name)
        for schema, name in objects
        if schema
        and (
            f'"{schema}"."{name}"' in statement
            or f"{schema}.{name}".lower() in statement.lower()
        )
    ]
    candidates = {
        "create": parse_name_after(
            statement, ["CREATE TABLE "], ["IF NOT EXISTS ", "ONLY "]
        ),
        "alter": parse_name_after(statement, ["ALTER TABLE "], ["ONLY "]),
        "on": parse_name_after(statement, ["<ON "], ["ONLY "]),
        "mention": mentioned_objects[0] if len(mentioned_objects) == 1 else None,
    }
    return next(
        ((rule, name) for rule, name in candidates.items() if name in objects),
        ("none", None),
    )


def view_of(statement: str) -> QualifiedName | None:
    return parse_name_after(statement, ["CREATE VIEW ", "CREATE OR REPLACE VIEW "], [])


def parse_index_name(statement: str) -> str:
    cursor = Cursor(statement)
    if not (cursor.take("CREATE INDEX ") or cursor.take("CREATE UNIQUE INDEX ")):
        return "index"
    cursor.take("CONCURRENTLY ")
    cursor.take("IF NOT EXISTS ")
    return _parse_column(cursor).strip('"') or cursor.quoted("'")[1:-1] or "index"


def definitions(text: str) -> list[str]:
    table_definitions, in_definition = [], False
    for line in text.split("\n"):
        if not in_definition and starts(line + "\n", "~CREATE TABLE "):
            table_definitions.append([])
            in_definition = True
        if in_definition:
            table_definitions[-1].append(line)
            in_definition = not squeeze(line).endswith(";")
    return ["\n".join(lines) for lines in table_definitions]


def rewrite_storage_clauses(text: str, num_tablets: int) -> str:
    text = apply_edits(
        text,
        [
            (pos + 10, cursor.at, " = false")
            for pos, cursor in find_occurrences(text, "<colocation~=~true>")
        ],
    )
    text = text.rstrip(WHITE_SPACE).rstrip(";")
    is_partition = holds(text, "<PARTITION OF>")
    with_clauses = list(find_occurrences(text, "<WITH~("))
    if not holds(text, "<colocation~=~false"):
        with_edits = [
            (pos, cursor.at, "WITH (COLOCATION = false, ")
            for pos, cursor in with_clauses[:1]
            if not is_partition
        ]
        text = apply_edits(
            text, with_edits or [(len(text), len(text), " WITH (COLOCATION = false)")]
        )
    if is_partition:
        return text + ";"
    split_edits = [
        (pos, cursor.at, "")
        for pos, cursor in find_occurrences(text, "<SPLIT INTO ")
        if cursor.run(str.isdigit) and cursor.take(" TABLETS>")
    ]
    text = apply_edits(text, split_edits) + f" SPLIT INTO {num_tablets} TABLETS;"
    for pattern in (",~<colocation_id~=", "<colocation_id~="):
        while occurrence := next(find_occurrences(text, pattern), None):
            occurrence[1].run(lambda char: char not in ",)")
            text = text[: occurrence[0]] + text[occurrence[1].at :]
    dangling_comma_edits = [
        (pos, pos + 1, "")
        for pos, _ in find_occurrences(text, ",")
        if squeeze(text[:pos])[-1:] in ("(", ",")
        or squeeze(text[pos:]).lstrip(",").startswith(")")
    ]
    return apply_edits(text, dangling_comma_edits)


def rewrite_hash_keys(text: str) -> tuple[str, int]:
    edits = []
    for _, cursor in find_occurrences(text, "<PRIMARY KEY~(~"):
        is_group = cursor.take("(")
        if (
            (cursor.run(lambda char: char != ")") and cursor.take(")"))
            if is_group
            else _parse_column(cursor).strip('"')
        ):
            end = cursor.at
            if cursor.take(" ASC>"):
                edits.append((end, cursor.at, " HASH"))
            elif not is_group and (cursor.take("~,") or cursor.take("~)")):
                edits.append((end, end, " HASH"))
    return apply_edits(text, edits), len(edits)


def rewrite_object_names(text: str) -> tuple[str, int]:
    prefix_edits, suffix_edits = [], []

    def record_rename(cursor: Cursor, prefix_edit: tuple[int, int, str]) -> None:
        is_quoted = cursor.peek() == '"'
        if "".join(iter(cursor.quoted, "")) if is_quoted else cursor.run(is_word):
            prefix_edits.append(prefix_edit)
            if not text[: cursor.at - is_quoted].endswith("_n"):
                suffix_edits.append(
                    (cursor.at - is_quoted, cursor.at - is_quoted, "_n")
                )

    add_start_by_end = {
        cursor.at: start for start, cursor in find_occurrences(text, "<ADD ")
    }
    for start, cursor in find_occurrences(text, "<CONSTRAINT "):
        record_rename(
            cursor,
            (
                add_start_by_end.get(start, start),
                cursor.at,
                "ADD " * (start in add_start_by_end) + "CONSTRAINT ",
            ),
        )
    for _, cursor in (
        *find_occurrences(text, "<CREATE INDEX "),
        *find_occurrences(text, "<CREATE UNIQUE INDEX "),
    ):
        start = cursor.at
        for modifier in ("CONCURRENTLY ", "IF NOT EXISTS "):
            lookahead = Cursor(text, cursor.at)
            if lookahead.take(modifier) and (
                is_word(lookahead.peek()) or lookahead.quoted()
            ):
                cursor.take(modifier)
        record_rename(cursor, (start, cursor.at, ""))
    return apply_edits(text, prefix_edits + suffix_edits), len(suffix_edits)


def retarget_references(
    text: str, schema: str | None, backup_name: str | None, live_name: str | None
) -> str:
    if None in (schema, backup_name, live_name) or backup_name == live_name:
        return text
    for template in ('"{0}"."{1}"', "{0}.{1}", '"{1}"'):
        old_reference = template.format(schema, backup_name).lower()
        edits = []
        pos = 0
        while (pos := text.lower().find(old_reference, pos)) >= 0:
            end = pos + len(old_reference)
            is_whole_name = template[0] == '"' or not any(
                map(is_word, text[max(pos - 1, 0) : pos] + text[end : end + 1])
            )
            edits += [(pos, end, template.format(schema, live_name))] * is_whole_name
            pos = end if is_whole_name else pos + 1
        text = apply_edits(text, edits)
    return text


def _parse_column(cursor: Cursor) -> str:
    return cursor.quoted() or cursor.run(lambda char: is_word(char) or char == ".")


def _split_at(text: str, positions: list[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise([0, *positions, len(text)])]
