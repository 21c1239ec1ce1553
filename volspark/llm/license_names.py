"""Names by which licences are called in one-sentence statements, such as "Released under the MIT License"."""

from __future__ import annotations

_PLAIN = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause", "BSD 0-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2", "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0", "Apache 2", "Apache v2", "Apache v2.0", "Apache Version 2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0", "ASL 2.0", "Apache License (Version 2.0)"],
    "Artistic-1.0-Perl": ["Artistic License 1.0 (Perl)"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD", "two-clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "three-clause BSD",
                     "BSD 3-Clause \"New\" or \"Revised\""],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero v1.0 Universal",
                "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "ISC": ["ISC"],
    "MIT": ["MIT", "MIT License (MIT)", "Expat", "MIT/Expat", "MIT (Expat)"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License v1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL v2.0", "MPLv2"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1", "OFL 1.1"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib", "zlib/libpng"],
}
_GNU = {
    "GPL": ("General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.0", "2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
    "GFDL": ("Free Documentation License", ["1.1", "1.2", "1.3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_names(short: str, long: str, version: str) -> dict[str, list[str]]:
    """Names of one version, and those that allow later ones."""
    names = []
    for number in {version, version.removesuffix(".0")}:
        for name in (f"GNU {long}", long, f"GNU {long} ({short})", f"GNU {short}", short):
            names += [f"{name}, version {number}", f"{name} v{number}", f"{name} {number}", f"version {number} of the {name}"]
        names += [f"{short}v{number}", f"GNU {short}v{number}"]
    later = ["or later", "or any later version", "or (at your option) any later version"]
    return {f"{short}-{version}": names, f"{short}-{version}-only": [f"{name} only" for name in names],
            f"{short}-{version}-or-later": [f"{name} {more}" for name in names for more in later]}


def _creative_commons_names(short: str, long: str, version: str) -> list[str]:
    longs = {long, long.replace("NonCommercial", "Non-Commercial"), long.replace("NoDerivatives", "NoDerivs"),
             long.replace("ShareAlike", "Share Alike"),
             long.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share Alike")}
    names = [f"CC {short} {version}", f"CC {short} v{version}", f"Creative Commons {short} {version}"]
    for name in longs:
        names += [f"Creative Commons {name} {version}", f"Creative Commons {name} {version} (CC {short} {version})"]
    return [f"{name}{area}" for name in names for area in ("", " International", " Unported", " Generic")]


def license_names() -> dict[str, set[str]]:
    """Names of each licence, with and without the word licence at their end."""
    names = {license_id: list(own) for license_id, own in _PLAIN.items()}
    for short, (long, versions) in _GNU.items():
        for version in versions:
            names |= _gnu_names(short, long, version)
    for short, long in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = _creative_commons_names(short, long, version)
    return {license_id: {license_id, *own, *(f"{name} License" for name in [license_id, *own])}
            for license_id, own in names.items()}
