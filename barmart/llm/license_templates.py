"""Templates for common licences and licence notices, in the markup that `licenses` compiles."""

_HOLDER = "<<var;name=holder;words=1-12>>"
_ADDRESS = "<<var;name=address;words=1-10>>"
_LICENSED_UNDER = (
    "<<var;name=verb;match=licensed|released|distributed|published|available>> under"
)
_OPTIONAL_THE = "<<beginOptional>>the<<endOptional>>"
_TERMS = f"{_OPTIONAL_THE} <<beginOptional>>terms of the<<endOptional>>"


def _version_template(version: int) -> str:
    return (
        f"<<var;name=version;match=version {version}|v{version}|v {version}|{version}>>"
    )


def _gnu_notice_template(name: str, version: int) -> str:
    return f"""you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>>
        version {version} <<beginOptional>>of the License<<endOptional>>
        <<beginOptional>>, or (at your option) any later version<<endOptional>>"""


def _creative_commons_template(short_name: str, full_name: str) -> str:
    return f"""{_LICENSED_UNDER} <<beginOptional>><<var;name=article;match=a|the>><<endOptional>>
        <<var;name=licence;match=CC {short_name}|Creative Commons {full_name}>> 4.0
        <<beginOptional>>International<<endOptional>> <<beginOptional>>License<<endOptional>>"""


_BULLET = "<<var;name=bullet;words=0-1>>"
_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_DISCLAIMER = f"THIS SOFTWARE IS PROVIDED BY {_HOLDER} AS IS"

# (label, template) pairs. A label may have several templates.
TEMPLATES = (
    (
        "mit",
        f"{_LICENSED_UNDER} {_TERMS} MIT <<var;name=spelling;match=License|Licence>>",
    ),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=work;words=1-12>> to deal in the <<var;name=work;words=1-2>> without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        <<beginOptional>>sublicense,<<endOptional>> and/or sell copies""",
    ),
    (
        "apache-2.0",
        f"""{_LICENSED_UNDER} {_TERMS} Apache License, {_version_template(2)}.0
        <<beginOptional>>(the "License"); you may not use <<var;name=work;words=1-4>> except in
        compliance with the License. <<beginOptional>>You may obtain a copy of the License at
        {_ADDRESS} Unless required by applicable law<<endOptional>><<endOptional>>""",
    ),
    (
        "gpl-2.0",
        f"{_LICENSED_UNDER} {_TERMS} GNU General Public License, {_version_template(2)}",
    ),
    ("gpl-2.0", _gnu_notice_template("GNU General Public License", 2)),
    (
        "gpl-3.0",
        f"{_LICENSED_UNDER} {_TERMS} GNU General Public License, {_version_template(3)}",
    ),
    ("gpl-3.0", _gnu_notice_template("GNU General Public License", 3)),
    ("lgpl-3.0", _gnu_notice_template("GNU Lesser General Public License", 3)),
    ("agpl-3.0", _gnu_notice_template("GNU Affero General Public License", 3)),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_BULLET} Neither the name of {_HOLDER} nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. {_BSD_DISCLAIMER}""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and <<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies""",
    ),
    (
        "mpl-2.0",
        f"""This Source Code Form is subject to the terms of the Mozilla Public License,
        {_version_template(2)}.0""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc-by-4.0", _creative_commons_template("BY", "Attribution")),
    ("cc-by-sa-4.0", _creative_commons_template("BY-SA", "Attribution-ShareAlike")),
    ("cc-by-nc-4.0", _creative_commons_template("BY-NC", "Attribution-NonCommercial")),
    ("cc-by-nd-4.0", _creative_commons_template("BY-ND", "Attribution-NoDerivatives")),
    ("all-rights-reserved", "All rights reserved"),
)
