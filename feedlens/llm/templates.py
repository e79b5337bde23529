"""A small sandboxed template language, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the tags ``for``, ``if``/``elif``/``else``, ``set`` and
``generation``. Expressions know literals, names, items of maps and lists, comparisons, ``and``/``or``/
``not``, ``+``, ``in`` and named filters; they reach no Python attribute and call nothing else, so a
template from outside can only arrange the values it is given. Text written inside ``generation`` is
what a model should learn to produce; its spans are returned with the rendered text.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from typing import Any

TAGS = re.compile(r"\{\{(?P<out>.*?)\}\}|\{%(?P<tag>.*?)%\}|\{#.*?#\}", re.S)
TOKENS = re.compile(r"""\s*(?:(?P<number>\d+)|(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
                    r"""|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[-+<>()\[\].,|]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t"}
CONSTANTS = {"true": True, "false": False, "none": None}
OPERATORS: dict[str, Callable] = {
    "==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt,
    ">=": operator.ge, "in": lambda a, b: a in b, "+": operator.add, "-": operator.sub,
}
COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in")
Node = tuple  # ("kind", parts...)


class TemplateError(ValueError):
    """The template is malformed or names something it may not use."""


class Expression:
    """Recursive-descent parser of one expression into nested nodes."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r} in {source!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def peek(self) -> str | None:
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else (None, None)
        return None if kind == "string" else text

    def take(self, *wanted: str) -> str | None:
        if self.peek() in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def expect(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"expected {sign!r}, found {self.peek()!r}")

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError(f"expected a name, found {self.peek()!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negation()
        while self.take("and"):
            node = ("and", node, self.negation())
        return node

    def negation(self) -> Node:
        return ("not", self.negation()) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.sum()
        while sign := self.take(*COMPARISONS):
            node = ("apply", sign, node, self.sum())
        return node

    def sum(self) -> Node:
        node = self.item()
        while sign := self.take("+", "-"):
            node = ("apply", sign, node, self.item())
        return node

    def item(self) -> Node:
        node = self.atom()
        while sign := self.take(".", "[", "|"):
            if sign == ".":
                node = ("item", node, ("value", self.name()))
            elif sign == "[":
                node = ("item", node, self.either())
                self.expect("]")
            else:
                node = ("filter", self.name(), node)
        return node

    def atom(self) -> Node:
        if self.take("("):
            node = self.either()
            self.expect(")")
            return node
        if self.at >= len(self.tokens):
            raise TemplateError("the expression ends too early")
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == "number":
            return ("value", int(text))
        if kind == "string":
            return ("value", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == "name":
            return ("value", CONSTANTS[text]) if text in CONSTANTS else ("name", text)
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str) -> list[Node]:
    """The syntax tree of a template: a list of nodes."""
    body: list[Node] = []
    #: Open tags: their word, what is known of them, and the list that their node goes to.
    stack: list[tuple[str, list, list[Node]]] = []
    at = 0
    for found in TAGS.finditer(source):
        body.append(("text", source[at:found.start()]))
        at = found.end()
        if found["out"] is not None:
            body.append(("out", Expression(found["out"]).whole()))
        elif found["tag"] is not None:
            word, _, rest = found["tag"].strip().partition(" ")
            if word == "set":
                name, _, value = rest.partition("=")
                body.append(("set", name.strip(), Expression(value).whole()))
            elif word == "for":
                name, _, value = rest.partition(" in ")
                stack.append(("for", [name.strip(), Expression(value).whole()], body))
                body = []
            elif word == "generation":
                stack.append(("generation", [], body))
                body = []
            elif word == "if":
                stack.append(("if", [Expression(rest).whole()], body))
                body = []
            elif word in ("elif", "else") and stack and stack[-1][0] == "if":
                stack[-1][1].extend([body, Expression(rest).whole() if word == "elif" else ("value", True)])
                body = []
            elif word.startswith("end") and stack and stack[-1][0] == word[3:]:
                kind, parts, outer = stack.pop()
                if kind == "if":
                    parts.append(body)
                    outer.append(("if", list(zip(parts[::2], parts[1::2]))))
                else:
                    outer.append((kind, *parts, body))
                body = outer
            else:
                raise TemplateError(f"unexpected tag {word!r}")
    if stack:
        raise TemplateError(f"{stack[-1][0]!r} is never closed")
    return [*body, ("text", source[at:])]


def fold(node: Node, filters: dict[str, Callable]) -> Node:
    """Compute what is constant in an expression."""
    kind, *parts = node
    if kind in ("value", "name"):
        return node
    parts = [fold(p, filters) if isinstance(p, tuple) else p for p in parts]
    if kind == "filter" and parts[0] not in filters:
        raise TemplateError(f"unknown filter {parts[0]!r}")
    if all(p[0] == "value" for p in parts if isinstance(p, tuple)):
        return ("value", closure((kind, *parts), filters)({}))
    return (kind, *parts)


def fold_body(body: list[Node], filters: dict[str, Callable]) -> list[Node]:
    """Fold expressions, drop branches that are never taken and join neighbouring text."""
    out: list[Node] = []
    for kind, *parts in body:
        if kind == "if":
            branches = []
            for test, then in parts[0]:
                test = fold(test, filters)
                if test[0] != "value" or test[1]:
                    branches.append((test, fold_body(then, filters)))
                if test[0] == "value" and test[1]:
                    break
            new = branches[0][1] if branches and branches[0][0][0] == "value" else [("if", branches)] if branches else []
        elif kind == "text":
            new = [("text", parts[0])] if parts[0] else []
        elif kind == "out":
            value = fold(parts[0], filters)
            new = [("text", shown(value[1]))] if value[0] == "value" else [("out", value)]
        elif kind == "set":
            new = [("set", parts[0], fold(parts[1], filters))]
        elif kind == "for":
            new = [("for", parts[0], fold(parts[1], filters), fold_body(parts[2], filters))]
        else:
            new = [("generation", fold_body(parts[0], filters))]
        for node in new:
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + node[1])
            else:
                out.append(node)
    return out


def shown(value: Any) -> str:
    return "" if value is None else str(value)


def closure(node: Node, filters: dict[str, Callable]) -> Callable[[dict], Any]:
    """A function from the values in scope to the expression's value; what is missing is none."""
    kind, *parts = node
    if kind == "value":
        return lambda scope, value=parts[0]: value
    if kind == "name":
        return lambda scope, name=parts[0]: scope.get(name)
    if kind == "filter":
        use, of = filters[parts[0]], closure(parts[1], filters)
        return lambda scope: use(of(scope))
    if kind == "not":
        of = closure(parts[0], filters)
        return lambda scope: not of(scope)
    a, b = (closure(p, filters) for p in parts[-2:])
    if kind == "and":
        return lambda scope: a(scope) and b(scope)
    if kind == "or":
        return lambda scope: a(scope) or b(scope)
    if kind == "apply":
        use = OPERATORS[parts[0]]
        return lambda scope: use(a(scope), b(scope))

    def item(scope: dict) -> Any:
        holder, key = a(scope), b(scope)
        if isinstance(holder, dict):
            return holder.get(key)
        return holder[key] if isinstance(holder, (list, str)) and isinstance(key, int) and -len(holder) <= key < len(holder) else None
    return item


class Rendering:
    """Text written so far, its length and the spans written as generated text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def writer(body: list[Node], filters: dict[str, Callable]) -> Callable[[dict, Rendering], None]:
    """A function that writes the nodes of ``body`` for the values in scope."""
    return in_turn([statement(node, filters) for node in body])


def in_turn(steps: list[Callable[[dict, Rendering], None]]) -> Callable[[dict, Rendering], None]:
    def run(scope: dict, out: Rendering) -> None:
        for step in steps:
            step(scope, out)
    return run


def statement(node: Node, filters: dict[str, Callable]) -> Callable[[dict, Rendering], None]:
    kind, *parts = node
    if kind == "text":
        return lambda scope, out, text=parts[0]: out.write(text)
    if kind == "out":
        of = closure(parts[0], filters)
        return lambda scope, out: out.write(shown(of(scope)))
    if kind == "set":
        of = closure(parts[1], filters)
        return lambda scope, out, name=parts[0]: scope.__setitem__(name, of(scope))
    if kind == "if":
        branches = [(closure(test, filters), writer(then, filters)) for test, then in parts[0]]

        def choose(scope: dict, out: Rendering) -> None:
            for test, then in branches:
                if test(scope):
                    return then(scope, out)
        return choose
    inner = writer(parts[-1], filters)
    if kind == "generation":
        def learn(scope: dict, out: Rendering) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))
        return learn
    name, of = parts[0], closure(parts[1], filters)

    def each(scope: dict, out: Rendering) -> None:
        values = of(scope) or []
        for i, value in enumerate(values):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(values) - 1}
            inner({**scope, name: value, "loop": loop}, out)
    return each


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """Compile ``source`` once; the function returned renders values to (text, generated spans)."""
    filters = filters or {}
    write = writer(fold_body(parse(source), filters), filters)

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        write(dict(values), out)
        return "".join(out.parts), out.spans
    return render
