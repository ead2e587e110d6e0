"""SQL expressions over the columns of the message log."""

PARTITION_KEY = ("topic", "partition_id")
MESSAGE_ID_COLUMNS = (*PARTITION_KEY, "msg_offset")

PAYLOAD_BYTES = "bigint(coalesce(octet_length(payload), 0))"
APPENDED_MS = "unix_millis(appended_at)"

# Producers compute the CRC-32 either over the payload alone or over the key followed by the payload.
IS_CHECKSUM_VALID = (
    "(checksum = crc32(coalesce(payload, X''))"
    " OR checksum = crc32(concat(coalesce(msg_key, X''), coalesce(payload, X''))))"
)
