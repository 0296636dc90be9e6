"""Jobs that write data: loads, snapshots, star schema builds, exports and the scheduled refresh."""
