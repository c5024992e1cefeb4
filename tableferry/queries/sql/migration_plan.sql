-- uses: checked_mapping
SELECT source_name, target_name, action, phase FROM checked_mapping
