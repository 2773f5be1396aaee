"""Small made-up texts and helpers shared by the tests."""

import random

# Invented texts for the tests: odd white space, several scripts, special strings, long runs and no text at all.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "word",
    "two words",
    "A  double  space,\n  and a line.\tTab \n",
    "It's we'll they've 12345 67 $$$ !!! <|endoftext|> end",
    "Überßen Éèê ñandú ı İstanbul Σίσυφος ΟΔΟΣ",
    "漢字かな交じり文 и кириллица العربية",
    "é combining ́ marks  nbsp em \x1c fs \x85 nel",
    "🙂🙂 emoji 👩‍👩‍👧 family",
    "x" * 3000,
    " " * 500 + "far" + "\n" * 300,
    "no_spaces_at_all" * 200,
]


def sentences(seed: int, count: int, words: int = 60) -> list[str]:
    """Made-up texts of random words."""
    draw = random.Random(seed)
    stems = ["".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(2, 9))) for _ in range(400)]
    return [" ".join(draw.choice(stems) for _ in range(draw.randint(1, words))) + "." for _ in range(count)]


def smallest_reachable(ids, links) -> dict:
    """For each id, the smallest id that links lead to, by walking the whole graph."""
    near = {i: set() for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    smallest = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in smallest:
                smallest[at] = i
                todo += near[at]
    return smallest
