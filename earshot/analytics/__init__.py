"""Reports on tracks, occupancy, loans, contacts and the sniffer network."""
