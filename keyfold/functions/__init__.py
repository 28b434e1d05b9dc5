"""Column-level building blocks: frame headers, the Protobuf decoder, the proto3 writer, text renderings, seeded draws."""
