"""Licence name and notice templates used by the licence scan."""

import re
from dataclasses import dataclass
from functools import cached_property

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_KEY_PHRASE_PATTERN = re.compile(r"\{(.+?)\}")


def _tokenize(text: str) -> list[bytes]:
    return _WORD_PATTERN.findall(text.encode().lower())


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence. Key phrases, marked with braces, must match exactly."""

    label: str
    wording: str

    def __post_init__(self):
        if not self.key_phrases:
            raise ValueError(
                f"The template for {self.label} has no key phrase in braces."
            )

    @cached_property
    def words(self) -> list[bytes]:
        """The template's words in order, tokenized and lower-cased the same way as documents."""
        return _tokenize(self.wording)

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[bytes]]]:
        """The start position in `words` and the tokens of each key phrase."""
        return [
            (len(_tokenize(self.wording[: phrase.start()])), _tokenize(phrase[1]))
            for phrase in _KEY_PHRASE_PATTERN.finditer(self.wording)
        ]


# Licence names alone. A match indicates a mention, not necessarily a licence grant.
NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Standard grant notices for common open licences.
NOTICES = (
    Template("mit", "released under the {MIT License}"),
    Template("mit", "licensed under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template("apache-2.0", "licensed under the {Apache License}, Version {2.0}"),
    Template("gpl-2.0", "{GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "{GNU General Public License}, {version 3}"),
    Template(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template("agpl", "GNU {Affero General Public License}"),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template("epl", "under the terms of the {Eclipse Public License}"),
    Template(
        "bsl-1.0", "distributed under the {Boost Software License}, Version {1.0}"
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0}"),
    Template("cc-by-4.0", "{CC BY 4.0}"),
    Template("cc-by-4.0", "{Creative Commons Attribution 4.0}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "Creative Commons {Attribution-ShareAlike}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "Creative Commons {Attribution-NonCommercial}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "Creative Commons {Attribution-NoDerivatives}"),
)
