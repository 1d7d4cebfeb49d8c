"""Column definitions for network sessions."""

# The model inputs. A feature's position here is its index in vectors and saved forests.
FEATURES = (
    "proto",
    "state",
    "dur",
    "sbytes",
    "dbytes",
    "sttl",
    "dttl",
    "sloss",
    "dloss",
    "sload",
    "dload",
    "spkts",
    "dpkts",
    "swin",
    "dwin",
    "stcpb",
    "dtcpb",
    "smeansz",
    "dmeansz",
    "trans_depth",
    "res_bdy_len",
    "sjit",
    "djit",
    "sintpkt",
    "dintpkt",
    "tcprtt",
    "synack",
    "ackdat",
    "is_sm_ips_ports",
    "ct_state_ttl",
    "ct_flw_http_mthd",
    "is_ftp_login",
    "ct_ftp_cmd",
    "ct_srv_src",
    "ct_srv_dst",
    "ct_dst_ltm",
    "ct_src_ltm",
    "ct_src_dport_ltm",
    "ct_dst_sport_ltm",
    "ct_dst_src_ltm",
)

# Fields that describe a session but are never used as model inputs.
DESCRIPTIVE_FIELDS = (
    "srcip",
    "sport",
    "dstip",
    "dsport",
    "service",
    "stime",
    "ltime",
    "attack_cat",
)

# Categorical features that sensors report as strings and that are mapped to numeric codes on load.
CODED_FIELDS = ("proto", "state")

# Storage and ingestion metadata, unrelated to the network activity itself.
STORAGE_FIELDS = ("_id", "_corrupt_record", "file_name", "line_no")

# The values of ``label`` and ``prediction``.
NORMAL = 0
ATTACK = 1
CLASSES = (NORMAL, ATTACK)


def normalise_column_name(field_name: str) -> str:
    """Convert a capture or document field name to a column name by lowercasing it and removing spaces."""
    return field_name.lower().replace(" ", "")
