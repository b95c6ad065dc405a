SELECT * FROM $settings_inventory
