"""Fixed rule tables of the honeypot pipeline.

These values decide classification, ATT&CK mapping, scoring and reporting, so
they are stated once here, in the order the rules apply them.  Operators compile
them into Spark ``Column`` expressions; nothing here runs per row in Python.
"""

from __future__ import annotations

# Sensor event ids that carry no attacker activity and are dropped during
# normalisation (housekeeping lines of the SSH/Telnet sensor).
NOISE_EVENT_IDS = (
    "cowrie.session.connect",
    "cowrie.session.closed",
    "cowrie.client.version",
    "cowrie.client.kex",
    "cowrie.server.version",
    "cowrie.client.size",
)

# Sensor event id -> normalised event type.  Anything else becomes "unknown".
EVENT_TYPES = {
    "cowrie.session.file_download": "malware_download",
    "cowrie.login.success": "login_success",
    "cowrie.command.input": "command_execution",
    "cowrie.direct-tcpip.request": "tunnel_attempt",
    "cowrie.session.file_upload": "file_upload",
    "cowrie.login.failed": "login_attempt",
    "cowrie.session.connect": "connection",
    "canary.triggered": "honeytoken_triggered",
    "web.login.attempt": "web_login_attempt",
}
UNKNOWN_EVENT_TYPE = "unknown"

# Base risk weight per event type; types not listed weigh DEFAULT_WEIGHT.
EVENT_WEIGHTS = {
    "malware_download": 40,
    "login_success": 35,
    "command_execution": 30,
    "tunnel_attempt": 25,
    "file_upload": 20,
    "login_attempt": 10,
    "connection": 5,
}
DEFAULT_WEIGHT = 5

# Event type -> (tactic id, tactic name, technique id, technique name).
ATTACK_MAP = {
    "malware_download": ("TA0011", "Command and Control", "T1105", "Ingress Tool Transfer"),
    "login_success": ("TA0001", "Initial Access", "T1078", "Valid Accounts"),
    "command_execution": ("TA0002", "Execution", "T1059", "Command and Scripting Interpreter"),
    "tunnel_attempt": ("TA0008", "Lateral Movement", "T1021", "Remote Services"),
    "file_upload": ("TA0003", "Persistence", "T1505", "Server Software Component"),
    "login_attempt": ("TA0001", "Initial Access", "T1110", "Brute Force"),
    "connection": ("TA0043", "Reconnaissance", "T1595", "Active Scanning"),
}
DEFAULT_ATTACK = ("TA0043", "Reconnaissance", "T1595", "Active Scanning")

# Command refinement for command_execution: the first group whose keyword is a
# substring of the lower-cased command sets (technique id, technique name).
COMMAND_GROUPS = (
    (("wget", "curl"), "T1059.004", "Unix Shell - Download"),
    (("chmod",), "T1059.004", "Unix Shell - Permission Change"),
    (("bash", "sh"), "T1059.004", "Unix Shell - Shell Execution"),
    (("python", "perl"), "T1059.006", "Python/Perl Execution"),
    (("nc", "ncat"), "T1059.004", "Unix Shell - Netcat"),
    (("rm -rf", "dd "), "T1485", "Data Destruction"),
    (("uname", "whoami", "id", "pwd"), "T1082", "System Information Discovery"),
    (("cat /etc/passwd",), "T1003", "OS Credential Dumping"),
)

ATTACK_URL_PREFIX = "https://attack.mitre.org/techniques/"

# Keywords of a dangerous command, tested on the lower-cased command.
# The CRITICAL_COMMAND rule uses these ten; trailing spaces matter.
CRITICAL_COMMAND_KEYWORDS = (
    "wget", "curl", "chmod +x", "python", "perl", "nc ", "/bin/sh",
    "cat /etc/passwd", "cat /etc/shadow", "rm -rf",
)
# The risk scorer uses the same ten plus two more.
RISK_COMMAND_KEYWORDS = CRITICAL_COMMAND_KEYWORDS + ("bash", "ncat")
# Shell chaining operators that add risk to a command execution.
COMMAND_CHAIN_TOKENS = (";", "&&", "|")
# Obfuscation markers, tested case-sensitively on the original command.
OBFUSCATION_MARKERS = ("base64 ", "b64decode", "\\x")

# Event severity bands on the risk score, highest first.
SEVERITY_BANDS = ((75, "CRITICAL"), (50, "HIGH"), (25, "MEDIUM"))
LOWEST_SEVERITY = "LOW"
# Severity order used for maxima and ties.
SEVERITY_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}

# Address prefixes treated as private (plain text prefix test).
PRIVATE_IP_PATTERN = r"^(10\.|172\.(1[6-9]|2[0-9]|3[01])\.|192\.168\.|127\.|::1)"

# Place given to private addresses and to addresses in no known range:
# (country_iso, country_name).  City, ASN and org are '' and coordinates 0.
PRIVATE_PLACE = ("LAN", "Réseau local")
UNKNOWN_PLACE = ("?", "Inconnu")

# Reputation lookups stay valid for strictly less than this many seconds.
INTEL_TTL_SECONDS = 21600
INTEL_PROVIDERS = ("abuseipdb", "virustotal")
# JSON path of the provider's value in a stored response body.
INTEL_VALUE_PATHS = {
    "abuseipdb": "$.data.abuseConfidenceScore",
    "virustotal": "$.data.attributes.last_analysis_stats.malicious",
}
# A known C2 address has an abuse score of at least this.
C2_ABUSE_FLOOR = 90

# Campaign sessions split at quiet gaps of at least this many seconds.
CAMPAIGN_GAP_SECONDS = 1860

# Block decisions: abuse score that blocks an address with no severe alert.
BLOCK_ABUSE_THRESHOLD = 80

# Web decoys: virtual hosts, paths and the fixed token of the tracking pixel.
WEB_LOGIN_VHOST = "vpn.portal.example"
CANARY_VHOST = "api.lure.example"
CANARY_TRIGGER_PREFIX = "/api/canary/trigger/"
CANARY_PIXEL_PATH = "/api/canary/assets/logo.png"
CANARY_PIXEL_TOKEN = "sqldump_rh_logo"

# Regulatory incident categories, looked up on the parent technique id of an
# incident's first technique; anything unlisted is DEFAULT_INCIDENT_CATEGORY.
INCIDENT_CATEGORIES = {
    "T1110": "1 - Acces non autorise",
    "T1078": "1 - Acces non autorise",
    "T1105": "2 - Logiciel malveillant",
    "T1485": "2 - Logiciel malveillant",
    "T1595": "4 - Collecte d'informations",
    "T1082": "4 - Collecte d'informations",
    "T1059": "5 - Intrusion / Execution",
    "T1505": "5 - Intrusion",
    "T1021": "5 - Intrusion",
    "T1003": "6 - Fraude / Usurpation",
}
DEFAULT_INCIDENT_CATEGORY = "4 - Collecte d'informations"
# Regulatory gravity labels per alert severity.
GRAVITY_LABELS = {"CRITICAL": "CRITIQUE", "HIGH": "ELEVE", "MEDIUM": "MOYEN", "LOW": "FAIBLE"}

# Default as-of time for look-back queries.
DEFAULT_AS_OF = "2026-04-01 00:00:00"
