"""Reference Avro codec that follows the specification and handles one value at a time. Schemas are parsed JSON.

All functions raise ``ValueError`` for data that does not match the schema.
"""

import io
import struct

TYPE_PROMOTIONS = {
    ("int", "long"),
    ("int", "float"),
    ("int", "double"),
    ("long", "float"),
    ("long", "double"),
}
TYPE_PROMOTIONS |= {("float", "double"), ("string", "bytes"), ("bytes", "string")}
BIT_WIDTHS = {"int": 32, "long": 64}


def get_schema_type(schema):
    return (
        "union"
        if isinstance(schema, list)
        else schema if isinstance(schema, str) else schema["type"]
    )


class Record(dict):
    """A decoded record with its Avro type name."""

    name = ""


def short_name(name):
    return name.rpartition(".")[2]


def get_name_and_aliases(schema):
    """Return a type's name followed by its aliases, without namespaces. Unnamed types get an empty name."""
    node = schema if isinstance(schema, dict) else {}
    return [
        short_name(name) for name in (node.get("name", ""), *node.get("aliases", ()))
    ]


def inline_named_types(schema, named_types=None):
    """Return the schema with every reference to a named type replaced by its definition."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        return [inline_named_types(branch, named_types) for branch in schema]
    if isinstance(schema, str):
        return named_types.get(short_name(schema), schema)
    inlined = schema | {
        key: inline_named_types(schema[key], named_types)
        for key in ("items", "values")
        if key in schema
    }
    inlined["fields"] = [
        field | {"type": inline_named_types(field["type"], named_types)}
        for field in schema.get("fields", ())
    ]
    named_types[get_name_and_aliases(schema)[0]] = inlined
    return inlined


def require(condition):
    if not condition:
        raise ValueError("the data does not fit the schema")


def fits(value, bits):
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def encode_long(value):
    zigzag = (value << 1) ^ (value >> 63)
    out = bytearray()
    while zigzag > 0x7F:
        out.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*out, zigzag])


def encode(value, schema):
    schema_type = get_schema_type(schema)
    if schema_type == "union":
        for index, branch in enumerate(schema):
            try:
                return encode_long(index) + encode(value, branch)
            except ValueError:
                continue
    require(schema_type != "union" and (value is None) == (schema_type == "null"))
    if schema_type == "record":
        encoded_fields = []
        for field in schema["fields"]:
            field_value = value.get(field["name"])
            if field_value is None and not (
                isinstance(field["type"], list) and "null" in field["type"]
            ):
                field_value = field.get("default")
            encoded_fields.append(encode(field_value, field["type"]))
        return b"".join(encoded_fields)
    if schema_type in ("array", "map"):
        if schema_type == "array":
            items = [encode(item, schema["items"]) for item in value]
        else:
            pairs = sorted(dict(value).items(), key=lambda pair: pair[0].encode())
            items = [
                encode(key, "string") + encode(item, schema["values"])
                for key, item in pairs
            ]
        return (encode_long(len(items)) + b"".join(items) if items else b"") + b"\0"
    if schema_type in BIT_WIDTHS:
        require(fits(value, BIT_WIDTHS[schema_type]))
        return encode_long(value)
    if schema_type in ("string", "bytes"):
        require(isinstance(value, str if schema_type == "string" else bytes))
        raw = value.encode() if schema_type == "string" else value
        return encode_long(len(raw)) + raw
    if schema_type == "enum":
        return encode_long(schema["symbols"].index(value))
    if schema_type == "fixed":
        require(len(value) == schema["size"])
        return value
    return (
        b""
        if schema_type == "null"
        else struct.pack(
            {"boolean": "?", "float": "<f", "double": "<d"}[schema_type], value
        )
    )


def take(stream, length):
    require(0 <= length < 2**31)
    raw = stream.read(length)
    require(len(raw) == length)
    return raw


def read_long(stream):
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = take(stream, 1)[0]
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            require(zigzag < 2**64)
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("a number without an end")


def decode(body, writer_schema, reader_schema):
    return read(io.BytesIO(body), writer_schema, reader_schema)


def read(stream, writer_schema, reader_schema):
    writer_type = get_schema_type(writer_schema)
    if writer_type == "union":
        branch_index = read_long(stream)
        require(0 <= branch_index < len(writer_schema))
        return read(stream, writer_schema[branch_index], reader_schema)
    branches = reader_schema if isinstance(reader_schema, list) else [reader_schema]
    matches = [
        branch
        for branch in branches
        if get_schema_type(branch) == writer_type
        and get_name_and_aliases(writer_schema)[0] in get_name_and_aliases(branch)
    ]
    matches += [
        branch
        for branch in branches
        if (writer_type, get_schema_type(branch)) in TYPE_PROMOTIONS
    ]
    require(matches)
    reader_schema = matches[0]
    if writer_type == "record":
        reader_fields = {
            name: field
            for field in reader_schema["fields"]
            for name in get_name_and_aliases(field)
        }
        field_pairs = [
            (field, reader_fields.get(field["name"], field))
            for field in writer_schema["fields"]
        ]
        decoded = {
            target["name"]: read(stream, field["type"], target["type"])
            for field, target in field_pairs
        }
        require(
            all(
                field["name"] in decoded or "default" in field
                for field in reader_schema["fields"]
            )
        )
        record = Record(
            (field["name"], decoded.get(field["name"], field.get("default")))
            for field in reader_schema["fields"]
        )
        record.name = get_name_and_aliases(reader_schema)[0]
        return record
    if writer_type in ("array", "map"):
        items = []
        while count := read_long(stream):
            if count < 0:
                read_long(stream)
            for _ in range(abs(count)):
                if writer_type == "array":
                    items.append(
                        read(stream, writer_schema["items"], reader_schema["items"])
                    )
                else:
                    items.append(
                        (
                            read(stream, "string", "string"),
                            read(
                                stream, writer_schema["values"], reader_schema["values"]
                            ),
                        )
                    )
        return items if writer_type == "array" else dict(items)
    if writer_type == "enum":
        value = read_long(stream)
        require(0 <= value < len(writer_schema["symbols"]))
        require(
            (is_known := writer_schema["symbols"][value] in reader_schema["symbols"])
            or "default" in reader_schema
        )
        return writer_schema["symbols"][value] if is_known else reader_schema["default"]
    if writer_type in BIT_WIDTHS:
        value = read_long(stream)
        require(fits(value, BIT_WIDTHS[writer_type]))
        return value if get_schema_type(reader_schema) in BIT_WIDTHS else float(value)
    if writer_type in ("string", "bytes"):
        raw = take(stream, read_long(stream))
        return raw.decode() if get_schema_type(reader_schema) == "string" else raw
    if writer_type == "boolean":
        return bool([b"\0", b"\1"].index(take(stream, 1)))
    if writer_type in ("float", "double"):
        return struct.unpack(
            f"<{writer_type[0]}", take(stream, 4 if writer_type == "float" else 8)
        )[0]
    return take(stream, writer_schema["size"]) if writer_type == "fixed" else None


def from_json(value, schema):
    """Decode a value from Avro's JSON encoding. Supports records of integers, strings, maps and unions of those."""
    schema_type = get_schema_type(schema)
    if schema_type == "union":
        if value is None:
            require("null" in schema)
            return None
        require(isinstance(value, dict) and len(value) == 1)
        [(branch_name, branch_value)] = value.items()
        require(branch_name in schema and branch_name != "null")
        return from_json(branch_value, branch_name)
    if schema_type == "record":
        require(
            isinstance(value, dict)
            and all(field["name"] in value for field in schema["fields"])
        )
        return {
            field["name"]: from_json(value[field["name"]], field["type"])
            for field in schema["fields"]
        }
    if schema_type == "map":
        require(isinstance(value, dict))
        return {key: from_json(item, schema["values"]) for key, item in value.items()}
    require(
        fits(value, BIT_WIDTHS[schema_type])
        if schema_type in BIT_WIDTHS
        else schema_type == "string" and isinstance(value, str)
    )
    return value
