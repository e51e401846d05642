"""License name and standard notice templates used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. A span matches if it scores at least ``min_score``; 1 requires the exact words."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


def _name_template(label: str, phrase: str) -> Template:
    return Template(phrase, label, phrase)


def _notice_template(label: str, text: str) -> Template:
    return Template(f"{label} notice", label, text, min_score=0.6)


BASE_NAME_TEMPLATES = (
    _name_template("mit", "mit license"),
    _name_template("apache", "apache license"),
    _name_template("gpl", "general public license"),
)

OTHER_NAME_TEMPLATES = (
    _name_template("agpl", "affero general public license"),
    _name_template("lgpl", "lesser general public license"),
    _name_template("mpl", "mozilla public license"),
    _name_template("epl", "eclipse public license"),
    _name_template("bsd", "bsd license"),
    _name_template("isc", "isc license"),
    _name_template("cc0", "cc0 1.0"),
    _name_template("cc-by", "cc by 4.0"),
    _name_template("cc-by-sa", "cc by-sa"),
    _name_template("cc-by-nc", "cc by-nc"),
    _name_template("cc-by-nd", "cc by-nd"),
    _name_template("creative-commons", "creative commons"),
    _name_template("all-rights-reserved", "all rights reserved"),
)

# The opening text of each license's standard notice, as included in licensed works.
NOTICE_TEMPLATES = (
    _notice_template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    _notice_template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    _notice_template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    _notice_template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    ),
    _notice_template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    _notice_template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    _notice_template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*BASE_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
