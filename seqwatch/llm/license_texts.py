"""Wordings of licence notices: the label, a phrase that must be there, and the text."""

NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    (
        "isc",
        "permission to use copy modify",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "bsd",
        "source and binary forms",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    (
        "zlib",
        "freely subject to the following restrictions",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        must not be misrepresented; you must not claim that you wrote the original software.""",
    ),
    (
        "apache",
        "apache license",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "gpl",
        "gnu general public license",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    (
        "lgpl",
        "lesser general public license",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    ),
    (
        "mpl",
        "mozilla public license",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    (
        "unlicense",
        "unencumbered software",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    ("mit", "mit license", "Released under the MIT License"),
    ("bsd", "bsd license", "Released under the BSD License"),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "general public license", "Licensed under the GNU General Public License, version 3"),
    ("lgpl", "lesser general public license", "Licensed under the GNU Lesser General Public License, version 3"),
    ("mpl", "mozilla public license", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "eclipse public license", "Made available under the terms of the Eclipse Public License 2.0"),
    ("cc0", "cc0 1 0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "creative commons attribution", "Licensed under a Creative Commons Attribution 4.0 International License"),
)
