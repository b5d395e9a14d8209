"""Handwritten sentences with PII annotated as ``{kind|value}``. All data is synthetic."""

import re

ANNOTATED_SENTENCES = """\
Contact: {name|Jane Doe}
For bookings ring {phone|020 7946 0958} before noon.
Our Paris desk answers on {phone|01 99 00 12 34} during the week.
Mobile {phone|07700 900123}, evenings only.
If nobody picks up, try {phone|(212) 555-0187} instead.
The clinic's fax is {phone|303-555-0142}.
Please call {phone|555-0199} and ask for the night porter.
Text me on {phone|+44 7700 900456} when you land.
Tel. {phone|030 23125678} (reception)
Attn: {name|Priya Raman}, accounts payable
The results were reviewed by Dr. {name|Tomás Okafor} last spring.
Dear {name|Morgan}, thank you for your letter.
Hello, my name is {name|Wei Zhang} and I live nearby.
Patient: {name|Alex J. Winter}
We spoke with Prof. {name|Ingrid Halvorsen} about glaciers.
{name|Robin Castellanos} signed the lease on Monday.
Thanks again to {name|Sam Whitfield} for the photographs.
Deliveries go to {address|48 Orchard Lane} after three.
They moved to {address|1600 Willow Creek Road} in May.
The flat at {address|7 Harbour Court} is still empty.
Returns: {address|310 Birch St}, back entrance
Send the draft to {email|r.ellis@example.org} by Friday.
To avoid spam I write it as {email|noor (at) example (dot) org} here.
You can reach me at {email|lee at example dot com} most days.
The login came from {ip|203.0.113.54} at midnight.
Its address is {ip|2001:0db8:85a3:0000:0000:8a2e:0370:7334} on the new network.
The gateway {ip|2001:db8::8a2e:370:7334} stopped answering.
Charge it to {card|4111 1111 1111 1111}, please.
The Amex ending the list is {card|3782 822463 10005} and has expired.
Their social security number, {ssn|078-05-1120}, was printed on the form.
The meeting moved from 2015-03-04 to 11/03/2015 at 09:30.
Turnover rose from 1 250 000 to 1 480 000 between 2013 and 2014.
Home | About | Contact | Privacy Policy
Contact Us Today for a free quote.
Note: Heavy Rain is expected on the South Coast.
Upgrade to version 4.12.1 before installing build 20150312.
The author argues that customer service has declined.
See pages 120-145 and 1998-2004 in the index.
ISBN 978-0-00-000000-2 is out of print.
The winning numbers were 4 18 23 31 42 and 7.
Flight 0815 leaves gate 22 at 07:45.
The High Court ruled on 12 March.
We took the long way down the road to the square.
"""
ANNOTATION_PATTERN = re.compile(r"\{(\w+)\|([^}]*)\}")


def parse_annotated_sentences() -> tuple[list[str], set[tuple[int, str, int, int]]]:
    """Return the plain sentences and their PII spans as (sentence index, kind, start, end)."""
    lines = ANNOTATED_SENTENCES.splitlines()
    spans = set()
    for index, line in enumerate(lines):
        for match in ANNOTATION_PATTERN.finditer(line):
            start = len(ANNOTATION_PATTERN.sub(r"\2", line[: match.start()]))
            spans.add((index, match[1], start, start + len(match[2])))
    return [ANNOTATION_PATTERN.sub(r"\2", line) for line in lines], spans
