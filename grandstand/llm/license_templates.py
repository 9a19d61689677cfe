"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license `label`.

    `min_score` is the minimum fraction of the template's words that a match must contain, in order.
    At 1 the words must also be contiguous; lower values allow insertions, substitutions and
    deletions.
    """

    name: str
    label: str
    text: str
    min_score: float = 0.7


def exact_phrase_template(text: str, label: str) -> Template:
    return Template(text, label, text, min_score=1.0)


BASE_PHRASES = (
    exact_phrase_template("mit license", "mit"),
    exact_phrase_template("apache license", "apache"),
    exact_phrase_template("general public license", "gpl"),
)

OTHER_PHRASES = (
    exact_phrase_template("lesser general public license", "lgpl"),
    exact_phrase_template("affero general public license", "agpl"),
    exact_phrase_template("mozilla public license", "mpl"),
    exact_phrase_template("eclipse public license", "epl"),
    exact_phrase_template("bsd license", "bsd"),
    exact_phrase_template("creative commons attribution", "cc-by"),
    exact_phrase_template("cc by 4.0", "cc-by"),
    exact_phrase_template("cc by-sa", "cc-by-sa"),
    exact_phrase_template("cc by-nc", "cc-by-nc"),
    exact_phrase_template("cc by-nd", "cc-by-nd"),
    exact_phrase_template("cc0 1.0", "cc0"),
)

# The grant clause of each license's standard notice, quoted verbatim.
NOTICES = (
    Template(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

STANDARD_TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
