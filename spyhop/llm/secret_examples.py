"""Synthetic training examples for the secret tagger, for use when no labelled secrets exist.

Real credentials should not be stored for training. Instead, random credentials in common formats
are inserted into corpus passages, along with similar-looking benign values as hard negatives.
"""

import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

Example = tuple[str, list[tuple[int, int]]]

# In the templates below, ``{hex:32-64}`` expands to 32 to 64 random characters of that alphabet.
ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "caps": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
# Credentials that can be identified by their format alone.
HIGH_ENTROPY_SECRETS = (
    "{hex:32-64}",
    "{mixed:24-48}",
    "{base64:40-64}",
    "AKIA{caps:16-16}",
    "ghp_{mixed:36-36}",
    "glpat-{mixed:20-20}",
    "sk_live_{mixed:24-24}",
    "sk-{mixed:32-48}",
    "xoxb-{digits:10-12}-{digits:10-12}-{mixed:24-24}",
    "eyJ{mixed:16-30}.eyJ{mixed:20-60}.{mixed:43-43}",
)
# Credentials that can only be identified from context.
LOW_ENTROPY_SECRETS = (
    "{lower:5-9}{digits:1-4}",
    "{upper:1-1}{lower:4-8}{digits:2-4}",
    "{mixed:8-16}",
)
SECRET_NAMES = (
    "password passwd pwd DB_PASS passphrase secret client_secret token auth_token api_key apikey "
    "SECRET_KEY access_key credentials"
).split()
BENIGN_NAMES = "name user host port version id path title timeout colour".split()
BENIGN_VALUES = (
    "{lower:3-12}",
    "{digits:1-20}",
    "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
    "{digits:4-4}-{digits:2-2}-{digits:2-2}",
    "+{digits:1-2} ({digits:3-3}) {digits:3-3}-{digits:4-4}",
    "{lower:3-9}{digits:0-4}@{lower:4-9}.com",
    "{lower:2-14}.{lower:2-14}{digits:0-4}@{lower:4-9}.org",
    "https://www.{lower:4-9}.org/{lower:2-9}/{lower:3-9}-{digits:1-6}",
    "/{lower:3-6}/{lower:3-9}{digits:0-2}/{lower:3-9}_{lower:3-9}.{lower:2-3}",
    "{lower:3-6}{upper:1-1}{lower:3-9}{upper:1-1}{lower:3-9}",
    "{lower:1-8}{digits:1-4}",
    "{upper:3-30}",
    "{lower:20-36}",
)
ASSIGNMENT_TEMPLATES = (
    ('{name} = "', '"'),
    ("{name} = '", "'"),
    ("{name}=", ""),
    ("{name}: ", ""),
    ('"{name}": "', '",'),
    ("export {name}=", ""),
    ("the {name} is ", ""),
)
OTHER_SECRET_CONTEXTS = (
    ("Authorization: Bearer ", ""),
    ("postgres://admin:", "@localhost/main"),
)
PROSE_TEMPLATES = (
    "Keep your {name} safe.",
    "The {name} is required, and so is a name.",
    "Forgot the {name}? Ask for another.",
)


def _fill_template(template: str, rng: Random) -> str:
    parts = []
    for literal, alphabet, length_range, _ in string.Formatter().parse(template):
        parts.append(literal)
        if alphabet:
            length = rng.randint(*map(int, length_range.split("-")))
            parts += rng.choices(ALPHABETS[alphabet], k=length)
    return "".join(parts)


def _generate_snippet(rng: Random) -> Example:
    """Generate a secret or benign value, with or without context, or prose that mentions one."""
    no_context = [("", "")]
    is_secret, value_templates, contexts, names = rng.choice(
        [
            (True, HIGH_ENTROPY_SECRETS, no_context, SECRET_NAMES),
            (
                True,
                HIGH_ENTROPY_SECRETS,
                ASSIGNMENT_TEMPLATES + OTHER_SECRET_CONTEXTS,
                SECRET_NAMES,
            ),
            (
                True,
                LOW_ENTROPY_SECRETS,
                ASSIGNMENT_TEMPLATES + OTHER_SECRET_CONTEXTS,
                SECRET_NAMES,
            ),
            (False, BENIGN_VALUES, no_context, BENIGN_NAMES),
            (False, BENIGN_VALUES, ASSIGNMENT_TEMPLATES, BENIGN_NAMES),
            (
                False,
                [""],
                [(sentence, "") for sentence in PROSE_TEMPLATES],
                SECRET_NAMES,
            ),
        ]
    )
    prefix, suffix = rng.choice(contexts)
    prefix = prefix.format(name=rng.choice(names))
    value = _fill_template(rng.choice(value_templates), rng)
    return prefix + value + suffix, (
        [(len(prefix), len(prefix) + len(value))] if is_secret else []
    )


def augment(passages: Sequence[Example], count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` examples, each mixing two labelled passages with up to three snippets."""
    rng = Random(seed)
    passage_iter = cycle(passages)
    examples = []
    for _ in range(count):
        parts = [
            *islice(passage_iter, 2),
            *(_generate_snippet(rng) for _ in range(rng.randint(0, 3))),
        ]
        text, spans = "", []
        for part, part_spans in rng.sample(parts, len(parts)):
            spans += [(len(text) + start, len(text) + end) for start, end in part_spans]
            text += part + rng.choice(" \n")
        examples.append((text, spans))
    return examples
