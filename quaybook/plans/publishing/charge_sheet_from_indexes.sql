FROM ${shipment_charge_sheet}
