"""Text templates of well-known public licenses, used for classifier training and template matching."""

# Names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "mit": [
        "MIT License",
        "MIT licensed",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
        "Expat License",
    ],
    "apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache 2.0 License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL License",
        "GPL v2",
        "GPL v3",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL v3",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "agpl": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL v3",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "gfdl": [
        "GNU Free Documentation License",
        "GNU FDL",
        "SPDX-License-Identifier: GFDL-1.3",
    ],
    "mpl": ["Mozilla Public License", "MPL 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY License",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": [
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "SPDX-License-Identifier: Unlicense",
    ],
}

# License titles and excerpts from their standard notices.
LICENSE_NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS',
        "Apache License, Version 2.0, January 2004",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "GNU General Public License, Version 2, June 1991",
        "GNU General Public License, Version 3, 29 June 2007",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library"
        " General Public License as published by the Free Software Foundation",
        "GNU Library General Public License, Version 2, June 1991",
        "GNU Lesser General Public License, Version 2.1, February 1999",
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        "GNU Affero General Public License, Version 3, 19 November 2007",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
        "Released into the public domain.",
        "Creative Commons Legal Code, CC0 1.0 Universal",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# Templates that grant a license by name.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under a {}; additional terms may apply.",
    "Distributed under the terms of the {}, see the accompanying file for details.",
    "Copyright 2020 the authors. All rights reserved. Use of this source code is governed by a {}.",
]

# Templates that mention a license without granting it. Used as training examples for the ordinary class.
MENTION_TEMPLATES = [
    "Unlike the {}, it was written by lawyers who argued about whether that is compatible.",
    "We read why the {} became popular and compared its history.",
]

# Licenses outside the known families. Used to train and calibrate the unknown class.
OTHER_LICENSE_NAMES = [
    "Academic Free License",
    "Adaptive Public License",
    "Arphic Public License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "CeCILL License",
    "Common Development and Distribution License",
    "Eclipse Public License 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public License",
    "Free Art License 1.3",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government License, version 3",
    "Open Software License 3.0",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "Universal Permissive License",
    "zlib License",
]

# Synthetic sentences that use license vocabulary without granting or reserving any rights.
HARD_NEGATIVES = [
    "She finally got her driving license last year.",
    "The restaurant lost its license to sell wine.",
    "Only a licensed electrician may do this work.",
    "A fishing license is available free of charge to any person under sixteen.",
    "He studied physics at MIT and later taught there.",
    "The Apache lived in the mountains of the south-west.",
    "We upgraded the Apache web server to version 2.0.",
    "The gnu is a large antelope.",
    "The garden is open to the general public on Sundays.",
    "All rights come with duties, and human rights belong to all.",
    "The front seats are reserved for the authors.",
    "Permission to build was granted under the terms of the agreement.",
    "The prisoner was released under the supervision of the court.",
    "Sheep still graze on the commons, and creative work is sold there.",
    "Please cc me on the reply by Friday.",
    "The copyright office published a notice about the new law.",
    "This program reads the source code of the library and its documentation files.",
    "The details of the case are not yet public, nor is the domain name.",
    "Version 3 of the software is distributed with or without a manual.",
    "The following conditions are met in this text.",
]
