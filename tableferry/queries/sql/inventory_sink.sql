SELECT * FROM scan_inventory
