"""A small sandboxed template language for conversations.

``{{ value }}`` prints, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% for x in
list %}`` work as usual, and ``{% generation %}`` marks text that a model is
trained to write. Values are names, fields (``message.text``), literals, ``==``,
``!=``, ``+``, ``and``, ``or``, ``not`` and filters (``text | escape``). Fields are looked up in
mappings only, so a template reaches nothing but the data it is given.

A template is parsed into a syntax tree, constants are folded, and the tree is
turned into Python closures that yield the text piece by piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

#: A printed text with its generation block's number, or 0 outside of any.
Piece = tuple[str, int]

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|().]))""", re.S)


def escape(text: str) -> str:
    """Break up control strings such as ``<|im_end|>`` so that none remains."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    """Write line ends and backslashes as two characters."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


FILTERS: dict[str, Callable] = {"escape": escape, "one_line": one_line, "trim": str.strip}
OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}
_LEVELS = [("or",), ("and",), ("==", "!="), ("+",)]


class TemplateError(ValueError):
    """The template is not well formed."""


class _Expression:
    """Parser of one expression into nested tuples."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            string, number, name, sign = found.groups()
            if string is not None:
                text = re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), string[1:-1], flags=re.S)
                self.tokens.append(("const", text))
            else:
                self.tokens.append(("const", int(number)) if number else ("word", name or sign))
            at = found.end()
        self.tokens.append(("end", None))

    def take(self, *words: str) -> str | None:
        kind, value = self.tokens[0]
        if kind == "word" and value in words:
            self.tokens.pop(0)
            return value
        return None

    def whole(self) -> tuple:
        tree = self.level(0)
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in expression")
        return tree

    def level(self, n: int) -> tuple:
        if n == len(_LEVELS):
            return self.value()
        if n == 2 and self.take("not"):
            return "not", self.level(2)
        tree = self.level(n + 1)
        while sign := self.take(*_LEVELS[n]):
            tree = "op", sign, tree, self.level(n + 1)
        return tree

    def value(self) -> tuple:
        if self.take("("):
            tree = self.level(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        else:
            kind, value = self.tokens.pop(0)
            if kind != "const" and not (kind == "word" and value.isidentifier()):
                raise TemplateError(f"expected a value, not {value!r}")
            tree = (kind if kind == "const" else "name"), value
        while sign := self.take(".", "|"):
            kind, value = self.tokens.pop(0)
            if kind != "word" or not value.isidentifier() or sign == "|" and value not in FILTERS:
                raise TemplateError(f"unknown {'filter' if sign == '|' else 'field'} {value!r}")
            tree = ("field" if sign == "." else "filter"), value, tree
        return tree


def parse(source: str) -> list[tuple]:
    """The syntax tree: a list of text, print, if, for and generation nodes."""
    parts = _TAG.split(source)

    def block(*ends: str) -> tuple[list[tuple], str, str]:
        nodes: list[tuple] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("print", _Expression(part[2:-2]).whole()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, word, rest
                nodes.append(statement(word, rest))
            elif part:
                nodes.append(("text", part))
        if "" not in ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return nodes, "", ""

    def statement(word: str, rest: str) -> tuple:
        if word == "generation":
            return "generation", block("endgeneration")[0]
        if word == "for":
            name, middle, items = rest.partition(" in ")
            if not middle or not name.strip().isidentifier():
                raise TemplateError(f"cannot read: for {rest}")
            return "for", name.strip(), _Expression(items).whole(), block("endfor")[0]
        if word == "if":
            test = _Expression(rest).whole()
            body, end, rest = block("elif", "else", "endif")
            other = [] if end == "endif" else [statement("if", rest)] if end == "elif" else block("endif")[0]
            return "if", test, body, other
        raise TemplateError(f"unknown statement {word!r}")

    return block("")[0]


def fold(node: tuple) -> tuple:
    """Work out whatever in an expression is constant."""
    if node[0] in ("const", "name"):
        return node
    head, parts = [x for x in node if not isinstance(x, tuple)], [fold(x) for x in node if isinstance(x, tuple)]
    node = *head, *parts
    if node[0] != "field" and all(p[0] == "const" for p in parts):
        return "const", evaluator(node)({})
    return node


def fold_nodes(nodes: list[tuple]) -> list[tuple]:
    """Fold expressions, choose constant branches and join constant texts."""
    out: list[tuple] = []
    for node in nodes:
        kind = node[0]
        new = [node]
        if kind == "print":
            value = fold(node[1])
            new = [("text", str(value[1]))] if value[0] == "const" else [("print", value)]
        elif kind == "if":
            test, yes, no = fold(node[1]), fold_nodes(node[2]), fold_nodes(node[3])
            new = (yes if test[1] else no) if test[0] == "const" else [("if", test, yes, no)]
        elif kind == "for":
            new = [("for", node[1], fold(node[2]), fold_nodes(node[3]))]
        elif kind == "generation":
            new = [("generation", fold_nodes(node[1]))]
        for item in new:
            if item[0] == "text" and out and out[-1][0] == "text":
                item = "text", out.pop()[1] + item[1]
            out.append(item)
    return out


def evaluator(node: tuple) -> Callable[[dict], object]:
    """A closure that works out an expression from the names in scope."""
    kind, value = node[0], node[1]
    if kind == "const":
        return lambda scope: value
    if kind == "name":
        return lambda scope: scope[value]
    if kind == "field":
        inner = evaluator(node[2])

        def field(scope: dict) -> object:
            found = inner(scope)
            if not isinstance(found, dict):
                raise TemplateError(f"no field {value!r} in a plain value")
            return found[value]
        return field
    if kind == "filter":
        inner, change = evaluator(node[2]), FILTERS[value]
        return lambda scope: change(inner(scope))
    if kind == "not":
        inner = evaluator(value)
        return lambda scope: not inner(scope)
    left, right, work = evaluator(node[2]), evaluator(node[3]), OPERATORS[value]
    if value in ("and", "or"):  # the right side only counts when it is needed
        return lambda scope: right(scope) if bool(found := left(scope)) == (value == "and") else found
    return lambda scope: work(left(scope), right(scope))


def compile_nodes(nodes: list[tuple]) -> Callable[[dict, int], Iterator[Piece]]:
    """A closure that yields the pieces of all nodes in order."""
    steps = [_compile(node) for node in nodes]

    def run(scope: dict, mark: int) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, mark)
    return run


def _compile(node: tuple) -> Callable[[dict, int], Iterable[Piece]]:
    kind = node[0]
    if kind == "text":
        return lambda scope, mark: ((node[1], mark),)
    if kind == "print":
        value = evaluator(node[1])
        return lambda scope, mark: ((str(value(scope)), mark),)
    if kind == "if":
        test, yes, no = evaluator(node[1]), compile_nodes(node[2]), compile_nodes(node[3])
        return lambda scope, mark: (yes if test(scope) else no)(scope, mark)
    if kind == "generation":
        body = compile_nodes(node[1])

        def generation(scope: dict, mark: int) -> Iterator[Piece]:
            scope["generation"][0] += 1
            return body(scope, scope["generation"][0])
        return generation
    name, items, body = node[1], evaluator(node[2]), compile_nodes(node[3])

    def loop(scope: dict, mark: int) -> Iterator[Piece]:
        for item in items(scope):
            yield from body({**scope, name: item}, mark)
    return loop


def compile_template(source: str) -> Callable[..., Iterator[Piece]]:
    """A function that takes the template's data by name and yields its pieces.
    Lists may be iterators; they are read as the text is made."""
    run = compile_nodes(fold_nodes(parse(source)))
    return lambda **data: run({**data, "generation": [0]}, 0)
